SELECT * FROM (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
           time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
           site, sensor_type,
           avg(reading_value) AS avg_value, min(reading_value) AS min_value, max(reading_value) AS max_value,
           count(*) AS n_readings, count(*) FILTER (WHERE status = 'ALERT') AS n_alerts,
           avg(ingest_lag_ms) AS avg_ingest_lag_ms
    FROM stream_silver GROUP BY ALL
)
WHERE window_end <= (SELECT max(event_time) FROM stream_silver) - INTERVAL 2 MINUTE
