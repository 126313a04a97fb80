-- Tools offered by a server or to a tenant that no call used.
SELECT observed_by, server_id, tenant_id, tool_name, count(DISTINCT snapshot_at) AS hours_offered,
       min(snapshot_at) AS first_offered, max(snapshot_at) AS last_offered,
       max(struct_pack(s := snapshot_at, b := schema_bytes)).b AS latest_schema_bytes
FROM (
  SELECT observed_by, server_id, CAST(NULL AS VARCHAR) AS tenant_id, tool_name, snapshot_at, schema_bytes
  FROM catalogue c WHERE observed_by = 'proxy'
    AND NOT EXISTS (SELECT 1 FROM tool_calls t WHERE t.server_id = c.server_id AND t.tool_name = c.tool_name)
  UNION ALL
  SELECT observed_by, CAST(NULL AS VARCHAR), tenant_id, tool_name, snapshot_at, schema_bytes
  FROM catalogue c WHERE observed_by = 'gateway'
    AND NOT EXISTS (SELECT 1 FROM tool_calls t WHERE t.tenant_id = c.tenant_id AND t.tool_name = c.tool_name))
GROUP BY ALL
