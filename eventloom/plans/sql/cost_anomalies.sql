-- Tenant days more than two population standard deviations above the tenant's daily mean.
SELECT tenant_id, event_date, effective_cost_usd, mean_usd, stddev_usd,
       (effective_cost_usd - mean_usd) / stddev_usd AS z
FROM (
  SELECT *, avg(effective_cost_usd) OVER (PARTITION BY tenant_id) AS mean_usd,
         stddev_pop(effective_cost_usd) OVER (PARTITION BY tenant_id) AS stddev_usd
  FROM (SELECT tenant_id, CAST(timezone('UTC', time) AS DATE) AS event_date,
               sum(coalesce(cache_aware_total_cost_usd, total_cost_usd, 0)) AS effective_cost_usd
        FROM metrics GROUP BY ALL))
WHERE stddev_usd > 0 AND (effective_cost_usd - mean_usd) / stddev_usd > 2
