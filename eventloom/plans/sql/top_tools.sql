-- The five most called tools of each tenant.
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, tool_name, calls FROM (
  SELECT tenant_id, tool_name, count(*) AS calls,
         row_number() OVER (PARTITION BY tenant_id ORDER BY count(*) DESC, tool_name) AS rank
  FROM tool_calls GROUP BY tenant_id, tool_name)
WHERE rank <= 5
