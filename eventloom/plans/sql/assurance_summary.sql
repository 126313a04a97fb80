-- Per tenant and day, assurance finding counts.
SELECT tenant_id, CAST(timezone('UTC', time) AS DATE) AS event_date, count(*) AS rows,
       CAST(sum(coalesce(assurance_inbound_count, 0)) AS BIGINT) AS inbound,
       CAST(sum(coalesce(assurance_outbound_count, 0)) AS BIGINT) AS outbound,
       CAST(sum(coalesce(nist_secure_resilient, 0)) AS BIGINT) AS nist_secure_resilient,
       CAST(sum(coalesce(nist_privacy_enhanced, 0)) AS BIGINT) AS nist_privacy_enhanced,
       CAST(sum(coalesce(nist_valid_reliable, 0)) AS BIGINT) AS nist_valid_reliable,
       CAST(sum(coalesce(nist_safe, 0)) AS BIGINT) AS nist_safe,
       count(*) FILTER (WHERE assurance_inbound_count > 0 OR assurance_outbound_count > 0
                        OR nist_secure_resilient > 0 OR nist_privacy_enhanced > 0
                        OR nist_valid_reliable > 0 OR nist_safe > 0) AS rows_with_findings
FROM metrics GROUP BY ALL
