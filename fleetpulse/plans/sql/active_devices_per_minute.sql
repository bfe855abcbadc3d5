SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, site,
       count(DISTINCT device_id) AS n_devices, count(*) AS n_readings
FROM silver
GROUP BY ALL
