-- Admitted tool-call records of gateway_records, normalised, with arrival order.
SELECT
  coalesce(
    CASE WHEN regexp_full_match(json_extract_string(txt, '$.data.occurred_at'),
              '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})')
         THEN try_cast(upper(json_extract_string(txt, '$.data.occurred_at')) AS TIMESTAMPTZ) END,
    CASE WHEN regexp_full_match(json_extract_string(txt, '$.time'),
              '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})')
         THEN try_cast(upper(json_extract_string(txt, '$.time')) AS TIMESTAMPTZ) END,
    "timestamp") AS occurred_at,
  CASE WHEN coalesce(t, '') = '' THEN '(unattributed)' ELSE t END AS tenant_id,
  eid AS event_id,
  CASE WHEN obs = 'gateway' THEN eid END AS gateway_event_id,
  CASE WHEN regexp_full_match(json_extract_string(txt, '$.data.token_id'),
            '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
       THEN lower(json_extract_string(txt, '$.data.token_id')) END AS token_id,
  nullif(json_extract_string(txt, '$.data.owner_sub'), '') AS owner_sub,
  nullif(json_extract_string(txt, '$.data.user_id'), '') AS user_id,
  nullif(json_extract_string(txt, '$.data.agent_id'), '') AS agent_id,
  nullif(json_extract_string(txt, '$.data.source_app'), '') AS source_app,
  nullif(json_extract_string(txt, '$.data.flow_id'), '') AS flow_id,
  nullif(json_extract_string(txt, '$.data.step_id'), '') AS step_id,
  nullif(json_extract_string(txt, '$.data.tool_call_id'), '') AS tool_call_id,
  tool AS tool_name,
  nullif(json_extract_string(txt, '$.data.server_id'), '') AS server_id,
  obs AS observed_by,
  outcome,
  CASE WHEN json_type(txt, '$.data.duration_ms') IN ('BIGINT', 'UBIGINT')
       THEN try_cast(json_extract_string(txt, '$.data.duration_ms') AS INTEGER) END AS duration_ms,
  CASE WHEN json_type(txt, '$.data.round_trip_ms') IN ('BIGINT', 'UBIGINT')
       THEN try_cast(json_extract_string(txt, '$.data.round_trip_ms') AS INTEGER) END AS round_trip_ms,
  CASE WHEN json_type(txt, '$.data.result_bytes') IN ('BIGINT', 'UBIGINT')
       THEN try_cast(json_extract_string(txt, '$.data.result_bytes') AS BIGINT) END AS result_bytes,
  CASE WHEN json_type(txt, '$.data.result_tokens_est') IN ('BIGINT', 'UBIGINT')
       THEN try_cast(json_extract_string(txt, '$.data.result_tokens_est') AS INTEGER) END AS result_tokens_est,
  CASE WHEN json_type(txt, '$.data.reduced_bytes') IN ('BIGINT', 'UBIGINT')
       THEN try_cast(json_extract_string(txt, '$.data.reduced_bytes') AS BIGINT) END AS reduced_bytes,
  CASE WHEN json_type(txt, '$.data.findings') = 'OBJECT'
       THEN json_extract_string(txt, '$.data.findings') END AS findings,
  CASE WHEN json_type(txt, '$.data.scan_skipped') = 'BOOLEAN'
       THEN json_extract_string(txt, '$.data.scan_skipped') = 'true' END AS scan_skipped,
  "timestamp", partition, "offset"
FROM (
  SELECT *,
         json_extract_string(txt, '$.id') AS eid,
         json_extract_string(txt, '$.data.tenant_id') AS t,
         json_extract_string(txt, '$.data.observed_by') AS obs,
         json_extract_string(txt, '$.data.tool_name') AS tool,
         json_extract_string(txt, '$.data.outcome') AS outcome
  FROM (
    SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS txt
    FROM gateway_records
    QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "timestamp") = 1
  )
  WHERE coalesce(json_valid(txt) AND json_type(txt) = 'OBJECT', false)
    AND json_extract_string(txt, '$.specversion') IS NOT DISTINCT FROM '1.0'
    AND json_extract_string(txt, '$.type') IS NOT DISTINCT FROM 'dev.gateway.tool_call.v1'
)
WHERE coalesce(eid, '') <> ''
  AND NOT (coalesce(t, '') = '' AND obs IS DISTINCT FROM 'proxy')
  AND coalesce(tool, '') <> ''
  AND obs IN ('proxy', 'gateway')
  AND outcome IN ('ok', 'tool_error', 'timeout', 'unreachable', 'blocked', 'no_result')
