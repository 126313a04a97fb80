-- Events per tenant, framework and severity; a framework counts once per row.
SELECT tenant_id, framework, severity, count(*) AS events, min(time) AS first_time, max(time) AS last_time
FROM (SELECT tenant_id, severity, time, unnest(list_distinct(frameworks)) AS framework
      FROM events WHERE frameworks IS NOT NULL)
WHERE framework IS NOT NULL
GROUP BY ALL
