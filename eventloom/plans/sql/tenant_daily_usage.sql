-- Per tenant and day: LLM usage next to tool calls and failures.
WITH r AS (SELECT tenant_id, CAST(timezone('UTC', time) AS DATE) AS event_date, count(*) AS requests,
                  CAST(sum(coalesce(total_tokens, 0)) AS BIGINT) AS total_tokens,
                  sum(coalesce(cache_aware_total_cost_usd, total_cost_usd, 0)) AS effective_cost_usd
           FROM metrics GROUP BY ALL),
     t AS (SELECT tenant_id, CAST(timezone('UTC', occurred_at) AS DATE) AS event_date, count(*) AS tool_calls,
                  count(*) FILTER (WHERE outcome IS DISTINCT FROM 'ok') AS tool_failures
           FROM tool_calls GROUP BY ALL)
SELECT coalesce(r.tenant_id, t.tenant_id) AS tenant_id, coalesce(r.event_date, t.event_date) AS event_date,
       coalesce(requests, 0) AS requests, coalesce(total_tokens, 0) AS total_tokens,
       coalesce(effective_cost_usd, 0) AS effective_cost_usd, coalesce(tool_calls, 0) AS tool_calls,
       coalesce(tool_failures, 0) AS tool_failures
FROM r FULL OUTER JOIN t ON r.tenant_id = t.tenant_id AND r.event_date = t.event_date
