WITH parsed AS (
    SELECT r.record_id, v.reason,
           CASE WHEN coalesce(json_valid(r.body), false) AND json_type(r.body) = 'OBJECT' THEN r.body END AS j
    FROM landing_records r JOIN ({ingest_validate}) v USING (record_id)
    WHERE v.reason IS NOT NULL
),
fields AS (
    SELECT record_id, reason, j ->> '$.device_id' AS device_id, j ->> '$.site' AS site, j ->> '$.sensor_type' AS sensor_type,
           CASE WHEN regexp_full_match(j ->> '$.reading_value', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN (j ->> '$.reading_value')::DOUBLE END AS reading_value,
           j ->> '$.unit' AS unit, j ->> '$.status' AS status,
           CASE WHEN regexp_full_match(j ->> '$.event_time', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN (j ->> '$.event_time')::DOUBLE END AS event_time
    FROM parsed
    WHERE coalesce(json_type(j, '$.device_id'), 'NULL') = 'VARCHAR' AND coalesce(json_type(j, '$.site'), 'NULL') = 'VARCHAR'
      AND coalesce(json_type(j, '$.sensor_type'), 'NULL') = 'VARCHAR'
      AND coalesce(json_type(j, '$.unit'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(j, '$.status'), 'NULL') IN ('NULL', 'VARCHAR')
)
SELECT * FROM fields WHERE reading_value IS NOT NULL AND event_time IS NOT NULL
