SELECT f.firmware, count(DISTINCT f.device_id) AS n_devices, count(DISTINCT b.device_id) AS n_reporting,
       count(b.device_id) AS n_readings, count(*) FILTER (WHERE b.alert OR b.breach) AS n_anomalies,
       CASE WHEN count(b.device_id) > 0 THEN count(*) FILTER (WHERE b.alert OR b.breach) / count(b.device_id) END AS anomaly_rate,
       avg(b.ingest_lag_ms) AS avg_ingest_lag_ms
FROM device_fleet f LEFT JOIN breaching b USING (device_id)
GROUP BY f.firmware
