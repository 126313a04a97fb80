-- Stored rows the batch removes and rows it adds, compared on every column.
SELECT 'delete' AS action, occurred_at, tenant_id, event_id, observed_by,
       CAST(timezone('UTC', occurred_at) AS DATE) AS occurred_date
FROM (SELECT * FROM stored_tool_calls EXCEPT SELECT * FROM tool_calls)
UNION ALL
SELECT 'insert', occurred_at, tenant_id, event_id, observed_by, CAST(timezone('UTC', occurred_at) AS DATE)
FROM (SELECT * FROM tool_calls EXCEPT SELECT * FROM stored_tool_calls)
