-- Share of rows with a declared workflow that drifted, per tenant.
SELECT tenant_id, count(*) AS declared, count(*) FILTER (WHERE workflow_drift) AS drifted,
       count(*) FILTER (WHERE workflow_drift) / count(*) AS rate
FROM metrics WHERE workflow_declared IS NOT NULL GROUP BY ALL
