-- Rows of the response metrics table: one per (time, tenant_id,
-- response_event_id), the earliest record winning.
SELECT time, tenant_id, account_id, token_id, owner_sub, vendor, model, workflow, source_app, workflow_declared, workflow_declared_op, workflow_inferred, workflow_drift, otel_map_version, experiment_id, experiment_variant, status, http_status, finish_reason, score_composite, score_cost, score_latency, score_efficacy, score_assurance, score_reliability, end_to_end_ms, prompt_tokens, completion_tokens, total_tokens, total_cost_usd, model_pricing_version, cache_creation_tokens, cache_read_tokens, cache_creation_cost_usd, cache_read_cost_usd, cache_aware_total_cost_usd, reduction_mode, projected_direct_payload_waste_usd, projected_reduction_relevance_usd, projected_reduction_slm_usd, projected_reduction_combined_usd, induced_output_waste_estimated_usd, genuine_post_model_waste_usd, context_efficiency_ratio, assurance_inbound_count, assurance_outbound_count, nist_secure_resilient, nist_privacy_enhanced, nist_valid_reliable, nist_safe, response_event_id, request_event_id, agent_id, agent_name, user_id, conversation_id, flow_id, principal_id, client_ip, identity_source, step_id, parent_step_id, flow_step_seq, agent_declared, agent_inferred, agent_drift, drift_source, tags, raw
FROM metrics_loaded
QUALIFY row_number() OVER (PARTITION BY time, tenant_id, response_event_id
                           ORDER BY "timestamp", partition, "offset") = 1
