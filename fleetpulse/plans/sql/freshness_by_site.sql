SELECT site,
       count(*) FILTER (WHERE recent) AS rows_total,
       max(ingestion_time) FILTER (WHERE recent) AS last_ingested_at,
       epoch({as_of})::BIGINT - epoch(date_trunc('second', max(ingestion_time) FILTER (WHERE recent)))::BIGINT AS seconds_since_last_row,
       quantile_disc(lat, 0.5) FILTER (WHERE recent) AS e2e_latency_p50_s,
       quantile_disc(lat, 0.95) FILTER (WHERE recent) AS e2e_latency_p95_s
FROM (
    SELECT *, ingestion_time >= {as_of} - INTERVAL 5 MINUTE AS recent,
           epoch(date_trunc('second', ingestion_time))::BIGINT - epoch(date_trunc('second', event_time))::BIGINT AS lat
    FROM silver
)
GROUP BY site
