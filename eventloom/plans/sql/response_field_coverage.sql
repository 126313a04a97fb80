-- Per day and field group, rows carrying any field of the group.
WITH d AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, count(*) AS rows,
    count(*) FILTER (WHERE workflow_declared IS NOT NULL OR workflow_declared_op IS NOT NULL
                     OR workflow_inferred IS NOT NULL OR workflow_drift IS NOT NULL OR otel_map_version IS NOT NULL) AS p_workflow_drift,
    count(*) FILTER (WHERE reduction_mode IS NOT NULL OR projected_direct_payload_waste_usd IS NOT NULL
                     OR projected_reduction_relevance_usd IS NOT NULL OR projected_reduction_slm_usd IS NOT NULL
                     OR projected_reduction_combined_usd IS NOT NULL OR induced_output_waste_estimated_usd IS NOT NULL
                     OR genuine_post_model_waste_usd IS NOT NULL OR context_efficiency_ratio IS NOT NULL) AS p_cost_decomposition,
    count(*) FILTER (WHERE cache_creation_tokens IS NOT NULL OR cache_read_tokens IS NOT NULL
                     OR cache_creation_cost_usd IS NOT NULL OR cache_read_cost_usd IS NOT NULL
                     OR cache_aware_total_cost_usd IS NOT NULL) AS p_cache,
    count(*) FILTER (WHERE experiment_id IS NOT NULL OR experiment_variant IS NOT NULL) AS p_experiment,
    count(*) FILTER (WHERE agent_id IS NOT NULL OR agent_name IS NOT NULL OR user_id IS NOT NULL
                     OR conversation_id IS NOT NULL OR flow_id IS NOT NULL OR principal_id IS NOT NULL
                     OR client_ip IS NOT NULL OR identity_source IS NOT NULL OR step_id IS NOT NULL
                     OR parent_step_id IS NOT NULL OR flow_step_seq IS NOT NULL OR agent_declared IS NOT NULL
                     OR agent_inferred IS NOT NULL OR agent_drift IS NOT NULL OR drift_source IS NOT NULL) AS p_agent_context
  FROM metrics GROUP BY ALL)
SELECT event_date, field_group, rows, present, present / rows AS share FROM (
  SELECT event_date, 'workflow_drift' AS field_group, rows, p_workflow_drift AS present FROM d
  UNION ALL SELECT event_date, 'cost_decomposition', rows, p_cost_decomposition FROM d
  UNION ALL SELECT event_date, 'cache', rows, p_cache FROM d
  UNION ALL SELECT event_date, 'experiment', rows, p_experiment FROM d
  UNION ALL SELECT event_date, 'agent_context', rows, p_agent_context FROM d)
