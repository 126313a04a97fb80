-- Admitted activity records on the activity and compliance topics, projected to
-- the events columns with their arrival order, before de-duplication by key.
SELECT
  coalesce(CASE WHEN regexp_full_match(json_extract_string(txt, '$.time'),
                      '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})')
                THEN try_cast(upper(json_extract_string(txt, '$.time')) AS TIMESTAMPTZ) END,
           "timestamp") AS time,
  CASE WHEN json_type(txt, '$.id') = 'VARCHAR' THEN json_extract_string(txt, '$.id') END AS event_id,
  coalesce(CASE WHEN json_type(txt, '$.tenantid') = 'VARCHAR' THEN json_extract_string(txt, '$.tenantid') END, '') AS tenant_id,
  CASE WHEN json_type(txt, '$.source') = 'VARCHAR' THEN json_extract_string(txt, '$.source') END AS source,
  CASE WHEN json_type(txt, '$.type') = 'VARCHAR' THEN json_extract_string(txt, '$.type') END AS type,
  CASE WHEN json_type(txt, '$.subject') = 'VARCHAR' THEN json_extract_string(txt, '$.subject') END AS subject,
  CASE WHEN json_type(txt, '$.spaceid') = 'VARCHAR' THEN json_extract_string(txt, '$.spaceid') END AS space_id,
  CASE WHEN json_type(txt, '$.userid') = 'VARCHAR' THEN json_extract_string(txt, '$.userid') END AS user_id,
  CASE WHEN json_type(txt, '$.requestid') = 'VARCHAR' THEN json_extract_string(txt, '$.requestid') END AS request_id,
  CASE WHEN json_type(txt, '$.severity') = 'VARCHAR' THEN json_extract_string(txt, '$.severity') END AS severity,
  CASE WHEN json_type(txt, '$.frameworks') = 'ARRAY'
       THEN CAST(json_extract(txt, '$.frameworks') AS VARCHAR[]) END AS frameworks,
  json_extract_string(txt, '$.data') AS data,
  txt AS raw,
  "timestamp", partition, "offset"
FROM (
  SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS txt
  FROM activity_records
  WHERE regexp_full_match(topic, 'app\.(activity|compliance)\..*')
  QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "timestamp") = 1
)
WHERE coalesce(json_valid(txt) AND json_type(txt) = 'OBJECT', false)
  AND json_type(txt, '$.specversion') = 'VARCHAR' AND json_extract_string(txt, '$.specversion') = '1.0'
  AND json_type(txt, '$.id') = 'VARCHAR' AND json_extract_string(txt, '$.id') <> ''
  AND NOT (json_type(txt, '$.data') = 'VARCHAR'
           AND NOT coalesce(json_valid(json_extract_string(txt, '$.data')), false))
