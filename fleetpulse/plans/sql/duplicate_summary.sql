SELECT device_id, sum(n_rows) AS n_rows, count(*) AS n_keys, sum(n_rows) - count(*) AS n_extra,
       count(*) FILTER (WHERE n_variants >= 2) AS n_conflicting_keys
FROM (
    SELECT device_id, event_time, count(*) AS n_rows,
           count(DISTINCT (site, sensor_type, reading_value, unit, status)) AS n_variants
    FROM valid
    GROUP BY device_id, event_time
)
GROUP BY device_id
