-- Assurance tag findings per tenant and category from each response's tags object.
SELECT tenant_id, category, sum(n) AS findings, count(*) AS rows
FROM (SELECT tenant_id, unnest(json_keys(tags)) AS category, tags FROM metrics
      WHERE coalesce(json_valid(tags), false) AND json_type(tags) = 'OBJECT')
CROSS JOIN LATERAL (SELECT CASE WHEN json_type(tags, '$."' || category || '"') IN ('BIGINT', 'UBIGINT')
                                THEN try_cast(json_extract_string(tags, '$."' || category || '"') AS BIGINT) END AS n)
WHERE n IS NOT NULL
GROUP BY tenant_id, category
