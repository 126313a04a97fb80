-- Per experiment variant: requests, errors, mean score, latency and cost.
SELECT tenant_id, experiment_id, experiment_variant, count(*) AS requests,
       count(*) FILTER (WHERE status = 'error' OR http_status >= 400) AS errors,
       avg(score_composite) AS mean_composite, avg(end_to_end_ms) AS mean_latency_ms,
       sum(coalesce(cache_aware_total_cost_usd, total_cost_usd, 0)) AS effective_cost_usd,
       sum(coalesce(cache_aware_total_cost_usd, total_cost_usd, 0)) / count(*) AS cost_per_request
FROM metrics WHERE experiment_id IS NOT NULL GROUP BY ALL
