-- The ordered tools each flow called.
SELECT tenant_id, flow_id, list(tool_name ORDER BY occurred_at, event_id) AS tools, count(*) AS calls,
       count(DISTINCT tool_name) AS distinct_tools, min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM tool_calls WHERE flow_id IS NOT NULL GROUP BY ALL
