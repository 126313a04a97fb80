-- Requests, flows, tokens and cost per tenant and agent.
SELECT tenant_id, agent_id, count(*) AS requests, count(DISTINCT flow_id) AS flows,
       CAST(sum(coalesce(total_tokens, 0)) AS BIGINT) AS total_tokens,
       sum(coalesce(cache_aware_total_cost_usd, total_cost_usd, 0)) AS effective_cost_usd,
       min(time) AS first_time, max(time) AS last_time
FROM metrics GROUP BY ALL
