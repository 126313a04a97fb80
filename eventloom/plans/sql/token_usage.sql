-- Per API token: LLM requests, tokens, cost and tool calls, owners, first and last use.
SELECT tenant_id, token_id, CAST(sum(r) AS BIGINT) AS requests, CAST(sum(tok) AS BIGINT) AS total_tokens,
       sum(usd) AS effective_cost_usd, CAST(sum(c) AS BIGINT) AS tool_calls,
       count(DISTINCT owner_sub) AS owners, min(t) AS first_seen, max(t) AS last_seen
FROM (
  SELECT tenant_id, token_id, 1 AS r, 0 AS c, coalesce(total_tokens, 0) AS tok,
         coalesce(cache_aware_total_cost_usd, total_cost_usd, 0) AS usd, owner_sub, time AS t
  FROM metrics WHERE token_id IS NOT NULL
  UNION ALL
  SELECT tenant_id, token_id, 0, 1, 0, 0.0, owner_sub, occurred_at FROM tool_calls WHERE token_id IS NOT NULL)
GROUP BY ALL
