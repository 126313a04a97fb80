-- Rows whose cache-aware total differs from legacy plus cache costs by 1e-9 or more.
SELECT time, tenant_id, response_event_id, model, model_pricing_version, total_cost_usd,
       cache_creation_cost_usd, cache_read_cost_usd, cache_aware_total_cost_usd,
       cache_aware_total_cost_usd - (coalesce(total_cost_usd, 0) + coalesce(cache_creation_cost_usd, 0)
                                     + coalesce(cache_read_cost_usd, 0)) AS difference
FROM metrics
WHERE cache_aware_total_cost_usd IS NOT NULL
  AND abs(cache_aware_total_cost_usd - (coalesce(total_cost_usd, 0) + coalesce(cache_creation_cost_usd, 0)
                                        + coalesce(cache_read_cost_usd, 0))) >= 1e-9
