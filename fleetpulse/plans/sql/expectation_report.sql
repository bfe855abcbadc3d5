SELECT 'device_id_not_null' AS rule, 'drop' AS action,
       count(*) FILTER (WHERE device_id IS NOT NULL) AS n_passed,
       count(*) FILTER (WHERE device_id IS NULL) AS n_failed
FROM bronze
UNION ALL
SELECT 'event_time_not_null', 'drop',
       count(*) FILTER (WHERE event_time IS NOT NULL AND NOT isnan(event_time)),
       count(*) FILTER (WHERE event_time IS NULL OR isnan(event_time))
FROM bronze
UNION ALL
SELECT 'known_sensor_type', 'warn',
       count(*) FILTER (WHERE sensor_type IN ('temperature', 'humidity', 'vibration', 'pressure')),
       count(*) FILTER (WHERE sensor_type IS NULL OR sensor_type NOT IN ('temperature', 'humidity', 'vibration', 'pressure'))
FROM bronze
WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(event_time)
