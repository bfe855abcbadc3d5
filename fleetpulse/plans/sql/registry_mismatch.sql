SELECT s.device_id, count(*) AS n_readings,
       count(*) FILTER (WHERE s.site IS DISTINCT FROM f.site) AS n_site_mismatch,
       count(*) FILTER (WHERE s.sensor_type IS DISTINCT FROM f.sensor_type) AS n_type_mismatch,
       count(*) FILTER (WHERE s.unit IS DISTINCT FROM f.unit) AS n_unit_mismatch
FROM silver s JOIN device_fleet f USING (device_id)
GROUP BY s.device_id
HAVING count(*) FILTER (WHERE s.site IS DISTINCT FROM f.site OR s.sensor_type IS DISTINCT FROM f.sensor_type
                          OR s.unit IS DISTINCT FROM f.unit) > 0
