-- Every loaded record of the three ingest streams with its lateness in seconds.
SELECT stream, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS lateness_s
FROM (
  SELECT 'activity' AS stream, time AS event_time, "timestamp" FROM activity_loaded
  UNION ALL SELECT 'response', time, "timestamp" FROM metrics_loaded
  UNION ALL SELECT 'tool_call', occurred_at, "timestamp" FROM sightings_loaded)
