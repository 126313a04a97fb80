-- Response envelopes the metrics load drops, with the first reason.
SELECT topic, partition, "offset", reason, tenant_id, response_event_id,
       CASE WHEN reason = 'cost_bound' THEN waste - cost END AS excess, txt AS raw
FROM (
  SELECT *, CASE WHEN tenant_id IS NULL THEN 'no_tenant'
                 WHEN response_event_id IS NULL THEN 'no_response_id'
                 WHEN waste > cost + 1e-9 THEN 'cost_bound' END AS reason
  FROM (
    SELECT topic, partition, "offset", txt,
           json_extract_string(txt, '$.data.tenant_id') AS tenant_id,
           json_extract_string(txt, '$.data.response_event_id') AS response_event_id,
           coalesce(CASE WHEN json_type(txt, '$.data.token_accounting.projected_direct_payload_waste_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                         THEN try_cast(json_extract_string(txt, '$.data.token_accounting.projected_direct_payload_waste_usd') AS DOUBLE) END, 0)
           + coalesce(CASE WHEN json_type(txt, '$.data.token_accounting.induced_output_waste_estimated_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                           THEN try_cast(json_extract_string(txt, '$.data.token_accounting.induced_output_waste_estimated_usd') AS DOUBLE) END, 0)
           + coalesce(CASE WHEN json_type(txt, '$.data.token_accounting.genuine_post_model_waste_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                           THEN try_cast(json_extract_string(txt, '$.data.token_accounting.genuine_post_model_waste_usd') AS DOUBLE) END, 0) AS waste,
           coalesce(CASE WHEN json_type(txt, '$.data.token_accounting.total_cost_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                         THEN try_cast(json_extract_string(txt, '$.data.token_accounting.total_cost_usd') AS DOUBLE) END, 0) AS cost
    FROM (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS txt FROM gateway_records
          QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "timestamp") = 1)
    WHERE coalesce(json_valid(txt) AND json_type(txt) = 'OBJECT', false)
      AND json_extract_string(txt, '$.specversion') IS NOT DISTINCT FROM '1.0'
      AND json_extract_string(txt, '$.type') IS NOT DISTINCT FROM 'dev.gateway.response.v1'))
WHERE reason IS NOT NULL
