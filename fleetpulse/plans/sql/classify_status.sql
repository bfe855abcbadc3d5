SELECT device_id, event_time, sensor_type, reading_value, status,
       CASE WHEN sensor_type NOT IN ('temperature', 'humidity', 'vibration', 'pressure') OR sensor_type IS NULL THEN NULL
            WHEN isnan(reading_value) OR reading_value > thr THEN 'ALERT'
            WHEN abs(reading_value - base) > 2.5 * sigma THEN 'WARN'
            ELSE 'OK' END AS derived_status
FROM (
    SELECT *,
           CASE sensor_type WHEN 'temperature' THEN 65.0 WHEN 'humidity' THEN 45.0 WHEN 'vibration' THEN 2.5 WHEN 'pressure' THEN 101.3 END AS base,
           CASE sensor_type WHEN 'temperature' THEN 0.8 WHEN 'humidity' THEN 1.5 WHEN 'vibration' THEN 0.3 WHEN 'pressure' THEN 0.2 END AS sigma,
           CASE sensor_type WHEN 'temperature' THEN 90.0 WHEN 'humidity' THEN 85.0 WHEN 'vibration' THEN 8.0 WHEN 'pressure' THEN 110.0 END AS thr
    FROM silver
)
