-- Findings per tenant and category from each call's findings object.
SELECT tenant_id, category, sum(n) AS findings, count(*) AS calls
FROM (SELECT tenant_id, unnest(json_keys(findings)) AS category, findings FROM tool_calls
      WHERE json_type(findings) = 'OBJECT')
CROSS JOIN LATERAL (SELECT CASE WHEN json_type(findings, '$."' || category || '"') IN ('BIGINT', 'UBIGINT')
                                THEN try_cast(json_extract_string(findings, '$."' || category || '"') AS BIGINT) END AS n)
WHERE n IS NOT NULL
GROUP BY tenant_id, category
