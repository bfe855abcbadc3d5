WITH parsed AS (
    SELECT record_id, body,
           CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM landing_records
)
SELECT record_id,
       CASE WHEN json_type(j, '$.device_id') = 'VARCHAR' THEN j ->> '$.device_id' END AS device_id,
       CASE WHEN json_type(j, '$.site') = 'VARCHAR' THEN j ->> '$.site' END AS site,
       CASE WHEN json_type(j, '$.sensor_type') = 'VARCHAR' THEN j ->> '$.sensor_type' END AS sensor_type,
       CASE WHEN json_type(j, '$.reading_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (j ->> '$.reading_value')::DOUBLE END AS reading_value,
       CASE WHEN json_type(j, '$.unit') = 'VARCHAR' THEN j ->> '$.unit' END AS unit,
       CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN j ->> '$.status' END AS status,
       CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (j ->> '$.event_time')::DOUBLE END AS event_time
FROM parsed
