SELECT event_time, device_id, site, sensor_type, reading_value, unit, status
FROM anomalies
WHERE event_time >= {as_of} - INTERVAL 30 MINUTE
ORDER BY event_time DESC, device_id
LIMIT 100
