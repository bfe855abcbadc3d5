SELECT m.*, n_late
FROM minute_agg m
JOIN (SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start, site, sensor_type, count(*) AS n_late
      FROM judged WHERE rn = 1 AND late GROUP BY ALL) gained USING (window_start, site, sensor_type)
WHERE m.window_end <= (SELECT max(event_time) FROM stream_silver) - INTERVAL 2 MINUTE
