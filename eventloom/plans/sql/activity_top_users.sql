-- The ten most active users of each tenant.
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, user_id, events FROM (
  SELECT tenant_id, user_id, count(*) AS events,
         row_number() OVER (PARTITION BY tenant_id ORDER BY count(*) DESC, user_id) AS rank
  FROM events WHERE user_id IS NOT NULL GROUP BY tenant_id, user_id)
WHERE rank <= 10
