-- Context efficiency ratio per model.
SELECT model, count(*) AS rows, avg(context_efficiency_ratio) AS mean_ratio,
       min(context_efficiency_ratio) AS min_ratio, max(context_efficiency_ratio) AS max_ratio,
       count(*) FILTER (WHERE context_efficiency_ratio < 0.5) AS below_half
FROM metrics WHERE context_efficiency_ratio IS NOT NULL GROUP BY ALL
