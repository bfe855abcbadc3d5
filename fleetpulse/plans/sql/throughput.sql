SELECT count(*) FILTER (WHERE ingestion_time >= {as_of} - INTERVAL 1 MINUTE) AS rows_1m,
       count(*) FILTER (WHERE ingestion_time >= {as_of} - INTERVAL 5 MINUTE) AS rows_5m,
       count(*) FILTER (WHERE ingestion_time >= {as_of} - INTERVAL 60 MINUTE) AS rows_60m,
       round((count(*) FILTER (WHERE ingestion_time >= {as_of} - INTERVAL 1 MINUTE))::DECIMAL(20, 0) / 60, 1)::DOUBLE AS events_per_second_1m
FROM silver
