-- Calls made through the proxy without a valid token, per server and tool.
SELECT server_id, tool_name, count(*) AS calls,
       count(*) FILTER (WHERE outcome IS DISTINCT FROM 'ok') AS failures,
       count(DISTINCT user_id) AS users, min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM tool_calls WHERE tenant_id = '(unattributed)' GROUP BY ALL
