-- The server and tool that each gateway tool name stands for, from call ids that exactly one
-- proxy event and one gateway event carry.
WITH calls AS (
  SELECT tenant_id, tool_call_id
  FROM sightings_loaded
  WHERE tool_call_id IS NOT NULL
  GROUP BY tenant_id, tool_call_id
  HAVING count(DISTINCT event_id) FILTER (WHERE observed_by = 'proxy') = 1
     AND count(DISTINCT event_id) FILTER (WHERE observed_by = 'gateway') = 1
), pairs AS (
  SELECT DISTINCT tenant_id, tool_call_id, g.tool_name AS gateway_tool_name, p.server_id, p.tool_name
  FROM calls
  JOIN sightings_loaded g USING (tenant_id, tool_call_id)
  JOIN sightings_loaded p USING (tenant_id, tool_call_id)
  WHERE g.observed_by = 'gateway' AND p.observed_by = 'proxy'
), totals AS (
  SELECT gateway_tool_name, count(DISTINCT (tenant_id, tool_call_id)) AS named FROM pairs GROUP BY gateway_tool_name
)
SELECT gateway_tool_name, server_id, tool_name, count(*) AS calls, count(*) / any_value(named) AS share
FROM pairs JOIN totals USING (gateway_tool_name)
GROUP BY gateway_tool_name, server_id, tool_name
