-- Hourly tool snapshot rows reported in gateway_records: proxy catalogue
-- events and gateway responses, one row per key, the earliest record (then
-- list position) winning.
SELECT snapshot_at, server_id, tool_name, schema_bytes, observed_by, tenant_id
FROM (
  SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', reported_at))) AS snapshot_at,
    CASE WHEN observed_by = 'proxy' THEN server_id END AS server_id,
    json_extract_string(el, '$.name') AS tool_name,
    CASE WHEN json_type(el, '$.schema_bytes') IN ('BIGINT', 'UBIGINT')
              AND try_cast(json_extract_string(el, '$.schema_bytes') AS BIGINT) BETWEEN 0 AND 2147483647
         THEN CAST(json_extract_string(el, '$.schema_bytes') AS INTEGER) END AS schema_bytes,
    observed_by, tenant_id, "timestamp", partition, "offset", pos
  FROM (
    SELECT *, elems[pos] AS el
    FROM (
      SELECT *, unnest(range(1, len(elems) + 1)) AS pos
      FROM (
        SELECT "timestamp", partition, "offset",
          CASE WHEN is_cat
               THEN coalesce(
                 CASE WHEN regexp_full_match(json_extract_string(txt, '$.data.snapshot_at'),
                           '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})')
                      THEN try_cast(upper(json_extract_string(txt, '$.data.snapshot_at')) AS TIMESTAMPTZ) END,
                 env_time, "timestamp")
               ELSE coalesce(env_time, "timestamp") END AS reported_at,
          CASE WHEN is_cat AND trim(json_extract_string(txt, '$.data.server_id'), ' ') <> ''
               THEN json_extract_string(txt, '$.data.server_id') END AS server_id,
          CASE WHEN is_cat THEN json_extract_string(txt, '$.data.observed_by') ELSE 'gateway' END AS observed_by,
          CASE WHEN trim(json_extract_string(txt, '$.data.tenant_id'), ' ') <> ''
               THEN json_extract_string(txt, '$.data.tenant_id') END AS tenant_id,
          CASE WHEN is_cat AND json_type(txt, '$.data.tools') = 'ARRAY' THEN json_extract(txt, '$.data.tools[*]')
               WHEN NOT is_cat AND json_type(txt, '$.data.tools_offered') = 'ARRAY'
               THEN json_extract(txt, '$.data.tools_offered[*]') END AS elems
        FROM (
          SELECT *,
            json_extract_string(txt, '$.type') = 'dev.gateway.tool_catalogue.v1' AS is_cat,
            CASE WHEN regexp_full_match(json_extract_string(txt, '$.time'),
                      '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})')
                 THEN try_cast(upper(json_extract_string(txt, '$.time')) AS TIMESTAMPTZ) END AS env_time
          FROM (
            SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS txt
            FROM gateway_records
            QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "timestamp") = 1
          )
          WHERE coalesce(json_valid(txt) AND json_type(txt) = 'OBJECT', false)
            AND json_extract_string(txt, '$.specversion') IS NOT DISTINCT FROM '1.0'
            AND json_extract_string(txt, '$.type') IN ('dev.gateway.tool_catalogue.v1', 'dev.gateway.response.v1')
        )
      )
      WHERE elems IS NOT NULL
    )
  )
  WHERE json_type(el) = 'OBJECT'
    AND trim(json_extract_string(el, '$.name'), ' ') <> ''
    AND observed_by IN ('proxy', 'gateway')
    AND reported_at IS NOT NULL
    AND ((observed_by = 'proxy' AND server_id IS NOT NULL) OR (observed_by = 'gateway' AND tenant_id IS NOT NULL))
)
QUALIFY row_number() OVER (PARTITION BY snapshot_at, server_id, tool_name, observed_by, tenant_id
                           ORDER BY "timestamp", partition, "offset", pos) = 1
