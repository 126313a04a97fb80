-- Calls stored as one proxy row and one gateway row.
SELECT tenant_id, tool_call_id,
       max(event_id) FILTER (WHERE observed_by = 'proxy') AS proxy_event_id,
       max(event_id) FILTER (WHERE observed_by = 'gateway') AS gateway_event_id,
       max(occurred_at) FILTER (WHERE observed_by = 'proxy') AS proxy_at,
       max(occurred_at) FILTER (WHERE observed_by = 'gateway') AS gateway_at,
       (epoch_us(max(occurred_at) FILTER (WHERE observed_by = 'gateway'))
        - epoch_us(max(occurred_at) FILTER (WHERE observed_by = 'proxy'))) / 1e6 AS gap_s
FROM tool_calls WHERE tool_call_id IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE observed_by = 'proxy') = 1 AND count(*) FILTER (WHERE observed_by = 'gateway') = 1
   AND count(*) FILTER (WHERE observed_by = 'both') = 0
