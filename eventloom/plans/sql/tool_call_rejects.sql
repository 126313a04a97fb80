-- Tool-call envelopes the merge load does not admit, with the first reason.
SELECT topic, partition, "offset", reason, eid AS event_id, obs AS observed_by, outcome FROM (
  SELECT *, CASE WHEN coalesce(eid, '') = '' THEN 'no_id'
                 WHEN coalesce(t, '') = '' AND obs IS DISTINCT FROM 'proxy' THEN 'no_tenant'
                 WHEN coalesce(tool, '') = '' THEN 'no_tool_name'
                 WHEN obs IS NULL OR obs NOT IN ('proxy', 'gateway') THEN 'bad_observer'
                 WHEN outcome IS NULL OR outcome NOT IN ('ok', 'tool_error', 'timeout', 'unreachable', 'blocked', 'no_result')
                   THEN 'bad_outcome' END AS reason
  FROM (
    SELECT topic, partition, "offset",
           json_extract_string(txt, '$.id') AS eid,
           json_extract_string(txt, '$.data.tenant_id') AS t,
           json_extract_string(txt, '$.data.observed_by') AS obs,
           json_extract_string(txt, '$.data.tool_name') AS tool,
           json_extract_string(txt, '$.data.outcome') AS outcome
    FROM (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS txt FROM gateway_records
          QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "timestamp") = 1)
    WHERE coalesce(json_valid(txt) AND json_type(txt) = 'OBJECT', false)
      AND json_extract_string(txt, '$.specversion') IS NOT DISTINCT FROM '1.0'
      AND json_extract_string(txt, '$.type') IS NOT DISTINCT FROM 'dev.gateway.tool_call.v1'))
WHERE reason IS NOT NULL
