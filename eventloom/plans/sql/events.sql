-- Rows of the events table: one per (time, tenant_id, event_id), the earliest
-- record by (timestamp, partition, offset) winning.
SELECT time, event_id, tenant_id, source, type, subject, space_id, user_id, request_id,
       severity, frameworks, data, raw
FROM activity_loaded
QUALIFY row_number() OVER (PARTITION BY time, tenant_id, event_id
                           ORDER BY "timestamp", partition, "offset") = 1
