SELECT s.device_id, s.event_time, f.retired_at::TIMESTAMP AS retired_at, s.site, s.sensor_type, s.reading_value, s.status
FROM silver s JOIN device_fleet f USING (device_id)
WHERE f.retired_at IS NOT NULL AND s.event_time >= f.retired_at::TIMESTAMP
