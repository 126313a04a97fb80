-- Rows reaching the bus later than the 2-minute watermark, per stream and day.
SELECT stream, event_date, count(*) AS records, count(*) FILTER (WHERE lateness_s > 120) AS late,
       max(lateness_s) AS max_lateness_s
FROM lateness GROUP BY ALL
