SELECT site, sensor_type, count(*) AS n_late, count(DISTINCT device_id) AS n_devices,
       count(*) FILTER (WHERE status = 'ALERT') AS n_alert,
       max((epoch_us(watermark) - epoch_us(event_time)) / 1000.0) AS max_behind_ms,
       min(committed_at) AS first_committed_at, max(committed_at) AS last_committed_at
FROM judged
WHERE late
GROUP BY ALL
