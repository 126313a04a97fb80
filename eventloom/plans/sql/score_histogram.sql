-- Composite score distribution per model in bins of ten points.
SELECT model, bin, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
FROM (SELECT model, CAST(CASE WHEN score_composite = 100 THEN 90
                              ELSE 10 * floor(score_composite / 10) END AS INTEGER) AS bin
      FROM metrics WHERE score_composite IS NOT NULL)
GROUP BY model, bin
