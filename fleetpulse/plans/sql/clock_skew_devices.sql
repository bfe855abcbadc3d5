SELECT device_id,
       count(*) FILTER (WHERE ingest_lag_ms < 0) AS n_ahead,
       count(*) AS n_readings,
       max(-ingest_lag_ms) FILTER (WHERE ingest_lag_ms < 0) AS max_ahead_ms,
       min(event_time) FILTER (WHERE ingest_lag_ms < 0) AS first_ahead_event_time
FROM silver
GROUP BY device_id
HAVING count(*) FILTER (WHERE ingest_lag_ms < 0) > 0
