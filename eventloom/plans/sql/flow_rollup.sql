-- Per agent flow: steps, span, tokens, cost, last status and tool calls.
SELECT f.tenant_id, f.flow_id, steps, distinct_steps, first_time, last_time,
       (epoch_us(last_time) - epoch_us(first_time)) / 1e6 AS span_s, total_tokens, effective_cost_usd,
       last_status, coalesce(c.tool_calls, 0) AS tool_calls
FROM (
  SELECT tenant_id, flow_id, count(*) AS steps, count(DISTINCT step_id) AS distinct_steps,
         min(time) AS first_time, max(time) AS last_time,
         CAST(sum(coalesce(total_tokens, 0)) AS BIGINT) AS total_tokens,
         sum(coalesce(cache_aware_total_cost_usd, total_cost_usd, 0)) AS effective_cost_usd,
         arg_max(status, (time, response_event_id)) AS last_status
  FROM metrics WHERE flow_id IS NOT NULL GROUP BY ALL) f
LEFT JOIN (SELECT tenant_id, flow_id, count(*) AS tool_calls FROM tool_calls
           WHERE flow_id IS NOT NULL GROUP BY ALL) c
  ON c.tenant_id = f.tenant_id AND c.flow_id = f.flow_id
