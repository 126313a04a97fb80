-- How often each server's tools fail, are blocked or give no result.
SELECT server_id, tool_name, count(*) AS calls,
       count(*) FILTER (WHERE outcome IN ('tool_error', 'timeout', 'unreachable')) AS failures,
       count(*) FILTER (WHERE outcome = 'blocked') AS blocked,
       count(*) FILTER (WHERE outcome = 'no_result') AS no_result,
       count(*) FILTER (WHERE outcome IN ('tool_error', 'timeout', 'unreachable')) / count(*) AS failure_rate
FROM tool_calls GROUP BY ALL
