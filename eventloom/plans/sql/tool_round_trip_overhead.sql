-- Per server and tool: mean execution time, round trip and their difference.
SELECT server_id, tool_name, count(*) AS calls, avg(duration_ms) AS mean_duration_ms,
       avg(round_trip_ms) AS mean_round_trip_ms,
       avg(CAST(round_trip_ms AS BIGINT) - duration_ms) AS mean_overhead_ms,
       max(CAST(round_trip_ms AS BIGINT) - duration_ms) AS max_overhead_ms
FROM tool_calls WHERE duration_ms IS NOT NULL AND round_trip_ms IS NOT NULL GROUP BY ALL
