-- Per tenant: calls seen by both observers, by the proxy only or the gateway only.
SELECT tenant_id, count(*) AS calls, count(*) FILTER (WHERE observed_by = 'both') AS both,
       count(*) FILTER (WHERE observed_by = 'proxy') AS proxy_only,
       count(*) FILTER (WHERE observed_by = 'gateway') AS gateway_only,
       count(*) FILTER (WHERE observed_by = 'both') / count(*) AS both_share
FROM tool_calls GROUP BY ALL
