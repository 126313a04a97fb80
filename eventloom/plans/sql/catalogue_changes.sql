-- Tools added to or removed from each server's toolset between consecutive snapshot hours.
SELECT server_id, snapshot_at, previous_at,
       list_sort(list_filter(toolset, lambda x: NOT list_contains(prev, x))) AS added,
       list_sort(list_filter(prev, lambda x: NOT list_contains(toolset, x))) AS removed
FROM (
  SELECT server_id, snapshot_at, toolset,
         lag(snapshot_at) OVER (PARTITION BY server_id ORDER BY snapshot_at) AS previous_at,
         lag(toolset) OVER (PARTITION BY server_id ORDER BY snapshot_at) AS prev
  FROM (SELECT server_id, snapshot_at, list_sort(list_distinct(list(tool_name))) AS toolset
        FROM catalogue WHERE observed_by = 'proxy' GROUP BY ALL))
WHERE previous_at IS NOT NULL AND toolset <> prev
