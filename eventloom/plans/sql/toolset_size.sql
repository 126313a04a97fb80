-- Tools offered and their summed schema size per observer, server or tenant and hour.
SELECT observed_by, server_id, tenant_id, snapshot_at, count(*) AS tools, count(schema_bytes) AS sized_tools,
       CAST(coalesce(sum(schema_bytes), 0) AS BIGINT) AS schema_bytes_total
FROM catalogue GROUP BY ALL
