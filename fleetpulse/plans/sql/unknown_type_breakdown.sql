SELECT sensor_type, count(*) AS n_readings, count(DISTINCT device_id) AS n_devices, count(DISTINCT site) AS n_sites
FROM silver
WHERE sensor_type NOT IN ('temperature', 'humidity', 'vibration', 'pressure')
GROUP BY sensor_type
