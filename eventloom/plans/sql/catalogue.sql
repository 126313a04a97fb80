-- The tool snapshot table after the load: stored rows plus the new rows.
SELECT snapshot_at, server_id, tool_name, schema_bytes, observed_by, tenant_id FROM stored_catalogue
UNION ALL
SELECT snapshot_at, server_id, tool_name, schema_bytes, observed_by, tenant_id FROM catalogue_new_rows
