-- Per tenant and server, the share of results that skipped the scan.
SELECT tenant_id, server_id, count(*) AS calls, count(*) FILTER (WHERE scan_skipped) AS skipped,
       count(*) FILTER (WHERE scan_skipped) / count(*) AS rate
FROM tool_calls WHERE scan_skipped IS NOT NULL GROUP BY ALL
