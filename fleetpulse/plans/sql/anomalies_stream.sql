SELECT event_time, ingestion_time, ingest_lag_ms, device_id, site, sensor_type, reading_value, unit, status
FROM stream_silver
WHERE coalesce(status = 'ALERT', false)
   OR coalesce(CASE sensor_type WHEN 'temperature' THEN reading_value > 90.0
                                WHEN 'humidity' THEN reading_value > 85.0
                                WHEN 'vibration' THEN reading_value > 8.0
                                WHEN 'pressure' THEN reading_value > 110.0 END, false)
