-- Declared against inferred workflow counts and shares.
SELECT tenant_id, workflow_declared, workflow_inferred, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY tenant_id, workflow_declared) AS share
FROM metrics WHERE workflow_declared IS NOT NULL AND workflow_inferred IS NOT NULL GROUP BY tenant_id, workflow_declared, workflow_inferred
