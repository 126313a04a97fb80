-- Records per topic, event type, spec version and parse status over both record tables.
SELECT topic, CASE WHEN parsed THEN json_extract_string(txt, '$.type') END AS event_type,
       CASE WHEN parsed THEN json_extract_string(txt, '$.specversion') END AS spec_version, parsed,
       count(*) AS records,
       count(DISTINCT CASE WHEN parsed THEN json_extract_string(txt, '$.id') END) AS envelopes,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM (SELECT *, coalesce(json_valid(txt) AND json_type(txt) = 'OBJECT', false) AS parsed
      FROM (SELECT topic, partition, "offset", "timestamp", CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS txt
            FROM (SELECT * FROM gateway_records UNION ALL SELECT * FROM activity_records)
            QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY "timestamp") = 1))
GROUP BY ALL
