SELECT device_id, event_time, count(*) AS n_rows,
       count(DISTINCT (site, sensor_type, reading_value, unit, status)) AS n_variants,
       min(reading_value) AS min_value, max(reading_value) AS max_value,
       min(committed_at) AS first_committed_at, max(committed_at) AS last_committed_at
FROM valid
GROUP BY device_id, event_time
HAVING count(DISTINCT (site, sensor_type, reading_value, unit, status)) >= 2
