-- Hours between a proxy server's first and last snapshot without a snapshot.
SELECT server_id, first_at, last_at, expected_hours, present_hours, expected_hours - present_hours AS missing_hours
FROM (SELECT server_id, min(snapshot_at) AS first_at, max(snapshot_at) AS last_at,
             CAST((epoch_us(max(snapshot_at)) // 3600000000) - (epoch_us(min(snapshot_at)) // 3600000000) + 1 AS BIGINT) AS expected_hours,
             count(DISTINCT snapshot_at) AS present_hours
      FROM catalogue WHERE observed_by = 'proxy' GROUP BY ALL)
