-- Snapshot rows whose key, NULLs equal, is not in stored_catalogue.
SELECT c.* FROM snapshots c
WHERE NOT EXISTS (
  SELECT 1 FROM stored_catalogue s
  WHERE s.snapshot_at = c.snapshot_at AND s.server_id IS NOT DISTINCT FROM c.server_id
    AND s.tool_name = c.tool_name AND s.observed_by = c.observed_by
    AND s.tenant_id IS NOT DISTINCT FROM c.tenant_id)
