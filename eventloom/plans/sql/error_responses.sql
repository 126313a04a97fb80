-- Failed responses per tenant, model, status, HTTP status and finish reason.
SELECT tenant_id, model, status, http_status, finish_reason, count(*) AS rows,
       min(time) AS first_time, max(time) AS last_time
FROM metrics WHERE status = 'error' OR http_status >= 400 GROUP BY ALL
