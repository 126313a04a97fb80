-- Requests in flight per vendor, model and UTC hour: how many, the most at one instant, and
-- the earliest such instant. The number in flight only rises where a request begins, so those
-- instants and the start of the hour are enough to look at.
WITH in_flight AS (
  SELECT vendor, model, begun, ended,
         unnest(generate_series(date_trunc('hour', begun), date_trunc('hour', ended - INTERVAL 1 MICROSECOND),
                                INTERVAL 1 HOUR)) AS hour
  FROM (SELECT vendor, model, time AS ended, time - to_milliseconds(end_to_end_ms) AS begun
        FROM metrics WHERE end_to_end_ms > 0)
), instants AS (
  SELECT DISTINCT vendor, model, hour, greatest(begun, hour) AS moment FROM in_flight
), levels AS (
  SELECT i.vendor, i.model, i.hour, i.moment, count(*) AS level
  FROM instants i JOIN in_flight f
    ON i.vendor IS NOT DISTINCT FROM f.vendor AND i.model IS NOT DISTINCT FROM f.model AND i.hour = f.hour
   AND f.begun <= i.moment AND i.moment < f.ended
  GROUP BY ALL
), totals AS (
  SELECT vendor, model, hour, count(*) AS requests FROM in_flight GROUP BY ALL
)
SELECT l.vendor, l.model, l.hour, t.requests, l.level AS peak, l.moment AS peak_at
FROM levels l JOIN totals t
  ON l.vendor IS NOT DISTINCT FROM t.vendor AND l.model IS NOT DISTINCT FROM t.model AND l.hour = t.hour
QUALIFY row_number() OVER (PARTITION BY l.vendor, l.model, l.hour ORDER BY l.level DESC, l.moment) = 1
