SELECT f.device_id, f.site, f.sensor_type,
       coalesce(f.retired_at::TIMESTAMP <= {as_of}, false) AS retired,
       coalesce(s.n_readings, 0) AS n_readings,
       s.last_event_time, s.last_ingested_at,
       epoch({as_of})::BIGINT - epoch(date_trunc('second', s.last_ingested_at))::BIGINT AS seconds_since_last_row
FROM device_fleet f
LEFT JOIN (
    SELECT device_id, count(*) AS n_readings, max(event_time) AS last_event_time, max(ingestion_time) AS last_ingested_at
    FROM silver GROUP BY device_id
) s USING (device_id)
