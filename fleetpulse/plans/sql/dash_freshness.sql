SELECT count(*) FILTER (WHERE ingestion_time >= {as_of} - INTERVAL 5 MINUTE) AS rows_total,
       max(ingestion_time) AS last_ingested_at,
       epoch({as_of})::BIGINT - epoch(date_trunc('second', max(ingestion_time)))::BIGINT AS seconds_since_last_row,
       quantile_disc(epoch(date_trunc('second', ingestion_time))::BIGINT - epoch(date_trunc('second', event_time))::BIGINT, 0.5) AS e2e_latency_p50_s,
       quantile_disc(epoch(date_trunc('second', ingestion_time))::BIGINT - epoch(date_trunc('second', event_time))::BIGINT, 0.95) AS e2e_latency_p95_s
FROM silver
