WITH parsed AS (
    SELECT record_id, landed_at, source_file, body,
           CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM landing_records
),
typed AS (
    SELECT *,
           json_type(j, '$.device_id') AS t_device_id, json_type(j, '$.site') AS t_site,
           json_type(j, '$.sensor_type') AS t_sensor_type, json_type(j, '$.reading_value') AS t_reading_value,
           json_type(j, '$.unit') AS t_unit, json_type(j, '$.status') AS t_status,
           json_type(j, '$.event_time') AS t_event_time
    FROM parsed
)
SELECT record_id,
       CASE WHEN j IS NULL
              OR coalesce(t_device_id, 'NULL') NOT IN ('NULL', 'VARCHAR')
              OR coalesce(t_site, 'NULL') NOT IN ('NULL', 'VARCHAR')
              OR coalesce(t_sensor_type, 'NULL') NOT IN ('NULL', 'VARCHAR')
              OR coalesce(t_unit, 'NULL') NOT IN ('NULL', 'VARCHAR')
              OR coalesce(t_status, 'NULL') NOT IN ('NULL', 'VARCHAR')
              OR coalesce(t_reading_value, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
              OR coalesce(t_event_time, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN 'malformed'
            WHEN coalesce(t_device_id, 'NULL') = 'NULL' OR coalesce(t_site, 'NULL') = 'NULL'
              OR coalesce(t_sensor_type, 'NULL') = 'NULL' OR coalesce(t_reading_value, 'NULL') = 'NULL'
              OR coalesce(t_event_time, 'NULL') = 'NULL'
            THEN 'missing_required'
            WHEN len(list_filter(json_keys(j), lambda k: k NOT IN ('device_id', 'site', 'sensor_type', 'reading_value',
                                                               'unit', 'status', 'event_time'))) > 0
            THEN 'unknown_field'
       END AS reason
FROM typed
