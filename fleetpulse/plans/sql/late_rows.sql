SELECT device_id, site, sensor_type, status, reading_value, event_time, committed_at, watermark
FROM judged
WHERE late
