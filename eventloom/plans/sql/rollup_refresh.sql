-- Old hourly buckets before the refresh start, recomputed buckets from it on.
WITH bounds AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', max("timestamp") - INTERVAL 4 HOUR))) AS start
  FROM gateway_records),
old AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', occurred_at))) AS hour, tenant_id, server_id, tool_name,
         count(*) AS calls,
         count(*) FILTER (WHERE outcome = 'ok') AS ok,
         count(*) FILTER (WHERE outcome = 'tool_error') AS tool_error,
         count(*) FILTER (WHERE outcome = 'timeout') AS timeout,
         count(*) FILTER (WHERE outcome = 'unreachable') AS unreachable,
         count(*) FILTER (WHERE outcome = 'blocked') AS blocked,
         count(*) FILTER (WHERE outcome = 'no_result') AS no_result,
         count(*) FILTER (WHERE observed_by = 'both') AS both,
         count(duration_ms) AS duration_rows,
         CAST(sum(coalesce(duration_ms, 0)) AS BIGINT) AS duration_ms_sum,
         CAST(sum(coalesce(result_bytes, 0)) AS BIGINT) AS result_bytes_sum
  FROM stored_tool_calls GROUP BY ALL)
SELECT o.* FROM old o, bounds b WHERE o.hour < b.start
UNION ALL
SELECT n.* FROM tool_call_hourly n, bounds b WHERE n.hour >= b.start
