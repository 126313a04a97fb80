-- Summed projected waste and savings of decomposed rows per tenant.
SELECT tenant_id, count(*) AS rows,
       sum(coalesce(projected_direct_payload_waste_usd, 0)) AS projected_direct_payload_waste_usd,
       sum(coalesce(projected_reduction_relevance_usd, 0)) AS projected_reduction_relevance_usd,
       sum(coalesce(projected_reduction_slm_usd, 0)) AS projected_reduction_slm_usd,
       sum(coalesce(projected_reduction_combined_usd, 0)) AS projected_reduction_combined_usd,
       sum(coalesce(induced_output_waste_estimated_usd, 0)) AS induced_output_waste_estimated_usd,
       sum(coalesce(genuine_post_model_waste_usd, 0)) AS genuine_post_model_waste_usd
FROM metrics WHERE reduction_mode IS NOT NULL GROUP BY ALL
