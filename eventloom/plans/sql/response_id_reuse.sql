-- Response ids held by more than one row.
SELECT tenant_id, response_event_id, count(*) AS rows, min(time) AS first_time, max(time) AS last_time,
       count(DISTINCT raw) = 1 AS same_raw
FROM metrics GROUP BY ALL HAVING count(*) > 1
