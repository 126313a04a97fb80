-- Call ids with more than one proxy-side or gateway-side event within a tenant.
SELECT tenant_id, tool_call_id, count(*) AS rows,
       count(DISTINCT CASE WHEN observed_by IN ('proxy', 'both') THEN event_id END) AS proxy_events,
       count(DISTINCT CASE WHEN observed_by IN ('gateway', 'both') THEN gateway_event_id END) AS gateway_events,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM tool_calls WHERE tool_call_id IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT CASE WHEN observed_by IN ('proxy', 'both') THEN event_id END) > 1
    OR count(DISTINCT CASE WHEN observed_by IN ('gateway', 'both') THEN gateway_event_id END) > 1
