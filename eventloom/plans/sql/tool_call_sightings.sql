-- Admitted tool-call sightings, one per (occurred_at, tenant_id, event_id), the
-- earliest record winning.
SELECT occurred_at, tenant_id, event_id, gateway_event_id, token_id, owner_sub, user_id, agent_id,
       source_app, flow_id, step_id, tool_call_id, tool_name, server_id, observed_by, outcome,
       duration_ms, round_trip_ms, result_bytes, result_tokens_est, reduced_bytes, findings, scan_skipped
FROM sightings_loaded
QUALIFY row_number() OVER (PARTITION BY occurred_at, tenant_id, event_id
                           ORDER BY "timestamp", partition, "offset") = 1
