SELECT window_start, site, sensor_type, avg_value, n_readings, n_alerts
FROM minute_agg
WHERE window_start >= {as_of} - INTERVAL 30 MINUTE
