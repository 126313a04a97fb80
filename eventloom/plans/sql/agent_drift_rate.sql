-- Share of rows with a declared agent whose inferred agent differs.
SELECT tenant_id, drift_source, count(*) AS declared, count(*) FILTER (WHERE agent_drift) AS drifted,
       count(*) FILTER (WHERE agent_drift) / count(*) AS rate
FROM metrics WHERE agent_declared IS NOT NULL GROUP BY ALL
