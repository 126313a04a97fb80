-- Per proxy server and tool: hours offered against calls made.
SELECT o.server_id, o.tool_name, hours_offered, coalesce(calls, 0) AS calls,
       coalesce(calls, 0) / hours_offered AS calls_per_hour
FROM (SELECT server_id, tool_name, count(DISTINCT snapshot_at) AS hours_offered
      FROM catalogue WHERE observed_by = 'proxy' GROUP BY ALL) o
LEFT JOIN (SELECT server_id, tool_name, count(*) AS calls FROM tool_calls
           WHERE observed_by IN ('proxy', 'both') GROUP BY ALL) u
  ON u.server_id = o.server_id AND u.tool_name = o.tool_name
