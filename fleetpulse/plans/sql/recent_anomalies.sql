SELECT event_time, device_id, site, sensor_type, reading_value, unit, status, round(ingest_lag_ms, 1) AS ingest_lag_ms
FROM anomalies
WHERE event_time >= {as_of} - INTERVAL 10 MINUTE
ORDER BY event_time DESC, device_id
LIMIT 50
