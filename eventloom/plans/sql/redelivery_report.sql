-- Envelopes delivered more than once per topic.
SELECT topic, envelope_id, count(*) AS deliveries, count(DISTINCT value) AS variants,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS spread_s
FROM (SELECT *, json_extract_string(txt, '$.id') AS envelope_id
      FROM (SELECT topic, partition, "offset", "timestamp", value, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS txt
            FROM (SELECT * FROM gateway_records UNION ALL SELECT * FROM activity_records)
            QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "timestamp") = 1)
      WHERE coalesce(json_valid(txt) AND json_type(txt) = 'OBJECT', false))
WHERE coalesce(envelope_id, '') <> ''
GROUP BY ALL HAVING count(*) > 1
