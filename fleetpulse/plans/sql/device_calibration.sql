SELECT f.device_id, f.site, f.sensor_type, coalesce(o.n_windows, 0) AS n_windows, o.peer_offset
FROM device_fleet f
LEFT JOIN (
    SELECT device_id, count(*) AS n_windows, median(l.level - p.level) AS peer_offset
    FROM levels l
    JOIN (SELECT site, sensor_type, period, median(level) AS level FROM levels GROUP BY ALL HAVING count(*) >= 3) p
      USING (site, sensor_type, period)
    GROUP BY device_id
) o USING (device_id)
