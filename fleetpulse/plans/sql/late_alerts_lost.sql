SELECT event_time, committed_at AS ingestion_time,
       (epoch_us(committed_at) - epoch_us(event_time)) / 1000.0 AS ingest_lag_ms,
       device_id, site, sensor_type, reading_value, unit, status, committed_at
FROM judged
WHERE rn = 1 AND late
  AND (coalesce(status = 'ALERT', false)
       OR coalesce(CASE sensor_type WHEN 'temperature' THEN reading_value > 90.0
                                    WHEN 'humidity' THEN reading_value > 85.0
                                    WHEN 'vibration' THEN reading_value > 8.0
                                    WHEN 'pressure' THEN reading_value > 110.0 END, false))
