SELECT window_start, site, sensor_type, round(avg_value, 2) AS avg_value, n_readings, n_alerts,
       round(avg_ingest_lag_ms, 1) AS avg_ingest_lag_ms
FROM minute_agg
WHERE window_start >= {as_of} - INTERVAL 15 MINUTE
ORDER BY window_start DESC, site, sensor_type
LIMIT 50
