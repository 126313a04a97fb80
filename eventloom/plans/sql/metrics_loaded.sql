-- Admitted response records ('1.0', with a tenant and a response id, waste within
-- cost + 1e-9) flattened to metrics columns with their arrival order.
SELECT
  coalesce(CASE WHEN regexp_full_match(json_extract_string(txt, '$.time'), '\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([Zz]|[+-]\d{2}:\d{2})') THEN try_cast(upper(json_extract_string(txt, '$.time')) AS TIMESTAMPTZ) END, "timestamp") AS time,
  json_extract_string(txt, '$.data.tenant_id') AS tenant_id,
  json_extract_string(txt, '$.data.account_id') AS account_id,
  CASE WHEN regexp_full_match(json_extract_string(txt, '$.data.auth_token_id'), '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN lower(json_extract_string(txt, '$.data.auth_token_id')) END AS token_id,
  nullif(json_extract_string(txt, '$.data.token_owner_sub'), '') AS owner_sub,
  json_extract_string(txt, '$.data.vendor') AS vendor,
  json_extract_string(txt, '$.data.model') AS model,
  json_extract_string(txt, '$.data.workflow') AS workflow,
  json_extract_string(txt, '$.data.source_app') AS source_app,
  json_extract_string(txt, '$.data.workflow_declared') AS workflow_declared,
  json_extract_string(txt, '$.data.workflow_declared_op') AS workflow_declared_op,
  json_extract_string(txt, '$.data.workflow_inferred') AS workflow_inferred,
  CASE WHEN json_type(txt, '$.data.workflow_drift') = 'BOOLEAN' THEN json_extract_string(txt, '$.data.workflow_drift') = 'true' END AS workflow_drift,
  json_extract_string(txt, '$.data.otel_map_version') AS otel_map_version,
  json_extract_string(txt, '$.data.experiment_id') AS experiment_id,
  json_extract_string(txt, '$.data.experiment_variant') AS experiment_variant,
  json_extract_string(txt, '$.data.status') AS status,
  CASE WHEN json_type(txt, '$.data.http_status') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.http_status') AS INTEGER) END AS http_status,
  json_extract_string(txt, '$.data.finish_reason') AS finish_reason,
  CASE WHEN json_type(txt, '$.data.scores.composite') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.scores.composite') AS INTEGER) END AS score_composite,
  CASE WHEN json_type(txt, '$.data.scores.cost') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.scores.cost') AS INTEGER) END AS score_cost,
  CASE WHEN json_type(txt, '$.data.scores.latency') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.scores.latency') AS INTEGER) END AS score_latency,
  CASE WHEN json_type(txt, '$.data.scores.efficacy') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.scores.efficacy') AS INTEGER) END AS score_efficacy,
  CASE WHEN json_type(txt, '$.data.scores.assurance') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.scores.assurance') AS INTEGER) END AS score_assurance,
  CASE WHEN json_type(txt, '$.data.scores.reliability') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.scores.reliability') AS INTEGER) END AS score_reliability,
  CASE WHEN json_type(txt, '$.data.event_timestamps.end_to_end_ms') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.event_timestamps.end_to_end_ms') AS INTEGER) END AS end_to_end_ms,
  CASE WHEN json_type(txt, '$.data.token_accounting.prompt_tokens') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.prompt_tokens') AS INTEGER) END AS prompt_tokens,
  CASE WHEN json_type(txt, '$.data.token_accounting.completion_tokens') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.completion_tokens') AS INTEGER) END AS completion_tokens,
  CASE WHEN json_type(txt, '$.data.token_accounting.total_tokens') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.total_tokens') AS INTEGER) END AS total_tokens,
  CASE WHEN json_type(txt, '$.data.token_accounting.total_cost_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.total_cost_usd') AS DOUBLE) END AS total_cost_usd,
  json_extract_string(txt, '$.data.token_accounting.model_pricing_version') AS model_pricing_version,
  CASE WHEN json_type(txt, '$.data.token_accounting.cache_creation_tokens') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.cache_creation_tokens') AS INTEGER) END AS cache_creation_tokens,
  CASE WHEN json_type(txt, '$.data.token_accounting.cache_read_tokens') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.cache_read_tokens') AS INTEGER) END AS cache_read_tokens,
  CASE WHEN json_type(txt, '$.data.token_accounting.cache_creation_cost_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.cache_creation_cost_usd') AS DOUBLE) END AS cache_creation_cost_usd,
  CASE WHEN json_type(txt, '$.data.token_accounting.cache_read_cost_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.cache_read_cost_usd') AS DOUBLE) END AS cache_read_cost_usd,
  CASE WHEN json_type(txt, '$.data.token_accounting.cache_aware_total_cost_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.cache_aware_total_cost_usd') AS DOUBLE) END AS cache_aware_total_cost_usd,
  json_extract_string(txt, '$.data.token_accounting.reduction_mode') AS reduction_mode,
  CASE WHEN json_type(txt, '$.data.token_accounting.projected_direct_payload_waste_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.projected_direct_payload_waste_usd') AS DOUBLE) END AS projected_direct_payload_waste_usd,
  CASE WHEN json_type(txt, '$.data.token_accounting.projected_reduction_relevance_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.projected_reduction_relevance_usd') AS DOUBLE) END AS projected_reduction_relevance_usd,
  CASE WHEN json_type(txt, '$.data.token_accounting.projected_reduction_slm_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.projected_reduction_slm_usd') AS DOUBLE) END AS projected_reduction_slm_usd,
  CASE WHEN json_type(txt, '$.data.token_accounting.projected_reduction_combined_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.projected_reduction_combined_usd') AS DOUBLE) END AS projected_reduction_combined_usd,
  CASE WHEN json_type(txt, '$.data.token_accounting.induced_output_waste_estimated_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.induced_output_waste_estimated_usd') AS DOUBLE) END AS induced_output_waste_estimated_usd,
  CASE WHEN json_type(txt, '$.data.token_accounting.genuine_post_model_waste_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.genuine_post_model_waste_usd') AS DOUBLE) END AS genuine_post_model_waste_usd,
  CASE WHEN json_type(txt, '$.data.token_accounting.context_efficiency_ratio') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.context_efficiency_ratio') AS DOUBLE) END AS context_efficiency_ratio,
  CASE WHEN json_type(txt, '$.data.assurance.inbound_count') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.assurance.inbound_count') AS INTEGER) END AS assurance_inbound_count,
  CASE WHEN json_type(txt, '$.data.assurance.outbound_count') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.assurance.outbound_count') AS INTEGER) END AS assurance_outbound_count,
  CASE WHEN json_type(txt, '$.data.assurance.nist_secure_resilient') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.assurance.nist_secure_resilient') AS INTEGER) END AS nist_secure_resilient,
  CASE WHEN json_type(txt, '$.data.assurance.nist_privacy_enhanced') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.assurance.nist_privacy_enhanced') AS INTEGER) END AS nist_privacy_enhanced,
  CASE WHEN json_type(txt, '$.data.assurance.nist_valid_reliable') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.assurance.nist_valid_reliable') AS INTEGER) END AS nist_valid_reliable,
  CASE WHEN json_type(txt, '$.data.assurance.nist_safe') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.assurance.nist_safe') AS INTEGER) END AS nist_safe,
  json_extract_string(txt, '$.data.response_event_id') AS response_event_id,
  json_extract_string(txt, '$.data.request_event_id') AS request_event_id,
  json_extract_string(txt, '$.data.agent_context.agent_id') AS agent_id,
  json_extract_string(txt, '$.data.agent_context.agent_name') AS agent_name,
  json_extract_string(txt, '$.data.agent_context.user_id') AS user_id,
  json_extract_string(txt, '$.data.agent_context.conversation_id') AS conversation_id,
  json_extract_string(txt, '$.data.agent_context.flow_id') AS flow_id,
  json_extract_string(txt, '$.data.agent_context.principal_id') AS principal_id,
  json_extract_string(txt, '$.data.agent_context.client_ip') AS client_ip,
  json_extract_string(txt, '$.data.agent_context.identity_source') AS identity_source,
  json_extract_string(txt, '$.data.agent_context.step_id') AS step_id,
  json_extract_string(txt, '$.data.agent_context.parent_step_id') AS parent_step_id,
  CASE WHEN json_type(txt, '$.data.agent_context.flow_step_seq') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.data.agent_context.flow_step_seq') AS INTEGER) END AS flow_step_seq,
  json_extract_string(txt, '$.data.agent_context.agent_declared') AS agent_declared,
  json_extract_string(txt, '$.data.agent_context.agent_inferred') AS agent_inferred,
  CASE WHEN json_type(txt, '$.data.agent_context.agent_drift') = 'BOOLEAN' THEN json_extract_string(txt, '$.data.agent_context.agent_drift') = 'true' END AS agent_drift,
  json_extract_string(txt, '$.data.agent_context.drift_source') AS drift_source,
  nullif(json_extract_string(txt, '$.data.assurance.tag_findings'), '') AS tags,
  txt AS raw,
  "timestamp", partition, "offset"
FROM (
  SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS txt
  FROM gateway_records
  QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "timestamp") = 1
)
WHERE coalesce(json_valid(txt) AND json_type(txt) = 'OBJECT', false)
  AND json_extract_string(txt, '$.specversion') IS NOT DISTINCT FROM '1.0'
  AND json_extract_string(txt, '$.type') IS NOT DISTINCT FROM 'dev.gateway.response.v1'
  AND json_extract_string(txt, '$.data.tenant_id') IS NOT NULL
  AND json_extract_string(txt, '$.data.response_event_id') IS NOT NULL
  AND coalesce(CASE WHEN json_type(txt, '$.data.token_accounting.projected_direct_payload_waste_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.projected_direct_payload_waste_usd') AS DOUBLE) END, 0) + coalesce(CASE WHEN json_type(txt, '$.data.token_accounting.induced_output_waste_estimated_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.induced_output_waste_estimated_usd') AS DOUBLE) END, 0) + coalesce(CASE WHEN json_type(txt, '$.data.token_accounting.genuine_post_model_waste_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.genuine_post_model_waste_usd') AS DOUBLE) END, 0) <= coalesce(CASE WHEN json_type(txt, '$.data.token_accounting.total_cost_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract_string(txt, '$.data.token_accounting.total_cost_usd') AS DOUBLE) END, 0) + 1e-9
