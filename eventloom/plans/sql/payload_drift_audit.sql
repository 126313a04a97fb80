-- Payload members the declared read schemas do not name.
WITH texts AS (
  SELECT 'activity' AS source, topic, partition, "offset", "timestamp",
         CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS txt
  FROM activity_records WHERE regexp_full_match(topic, 'app\.(activity|compliance)\..*')
  UNION ALL
  SELECT 'gateway', topic, partition, "offset", "timestamp",
         CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END
  FROM gateway_records),
recs AS (
  SELECT CASE WHEN source = 'activity' THEN 'activity'
              ELSE CASE json_extract_string(txt, '$.type')
                     WHEN 'dev.gateway.response.v1' THEN 'response'
                     WHEN 'dev.gateway.tool_call.v1' THEN 'tool_call'
                     WHEN 'dev.gateway.tool_catalogue.v1' THEN 'tool_catalogue' END END AS event_kind,
         topic, partition, "offset", "timestamp", txt
  FROM texts),
objs AS (
  SELECT * FROM recs
  WHERE event_kind IS NOT NULL AND coalesce(json_valid(txt) AND json_type(txt) = 'OBJECT', false)
    AND json_extract_string(txt, '$.specversion') IS NOT DISTINCT FROM '1.0'
  QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "timestamp") = 1),
paths AS (
  SELECT event_kind, topic, partition, "offset", "timestamp", unnest(json_keys(txt)) AS field_path FROM objs
  UNION
  SELECT event_kind, topic, partition, "offset", "timestamp", 'data.' || unnest(json_keys(json_extract(txt, '$.data')))
  FROM objs WHERE event_kind <> 'activity' AND json_type(txt, '$.data') = 'OBJECT')
SELECT event_kind, field_path, count(DISTINCT (topic, partition, "offset")) AS records,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM paths p
WHERE NOT EXISTS (SELECT 1 FROM declared_fields d WHERE d.event_kind = p.event_kind AND d.field_path = p.field_path)
GROUP BY ALL
