SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, sensor_type,
       count(*) AS n_anomalies,
       count(*) FILTER (WHERE alert) AS n_alert_status,
       count(*) FILTER (WHERE breach) AS n_breach,
       count(DISTINCT device_id) AS n_devices
FROM breaching
WHERE alert OR breach
GROUP BY ALL
