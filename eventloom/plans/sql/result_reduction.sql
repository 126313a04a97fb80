-- Per server, how much the proxy shrank tool results.
SELECT server_id, count(*) AS calls, sum(result_bytes) AS result_bytes, sum(reduced_bytes) AS reduced_bytes,
       CASE WHEN sum(result_bytes) <> 0 THEN 1 - sum(reduced_bytes) / sum(result_bytes) END AS saved_share
FROM tool_calls WHERE result_bytes IS NOT NULL AND reduced_bytes IS NOT NULL GROUP BY ALL
