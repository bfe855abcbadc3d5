SELECT sensor_type, count(*) AS n_anomalies
FROM anomalies
WHERE event_time >= {as_of} - INTERVAL 30 MINUTE
GROUP BY sensor_type
ORDER BY n_anomalies DESC, sensor_type
