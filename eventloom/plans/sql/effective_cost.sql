-- Legacy against cache-aware cost per tenant, model and pricing version.
SELECT tenant_id, model, model_pricing_version, count(*) AS rows,
       count(cache_aware_total_cost_usd) AS cached_rows,
       sum(coalesce(total_cost_usd, 0)) AS legacy_cost_usd,
       sum(coalesce(cache_aware_total_cost_usd, total_cost_usd, 0)) AS effective_cost_usd,
       sum(coalesce(cache_aware_total_cost_usd, total_cost_usd, 0)) - sum(coalesce(total_cost_usd, 0)) AS gap_usd
FROM metrics GROUP BY ALL
