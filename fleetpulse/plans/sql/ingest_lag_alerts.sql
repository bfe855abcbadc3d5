SELECT window_start, device_id, count(*) AS n_readings,
       list_sort(list(ingest_lag_ms))[(95 * count(*) + 99) // 100] AS p95_lag_ms, max(ingest_lag_ms) AS max_lag_ms
FROM (SELECT *, date_trunc('minute', ingestion_time) AS window_start FROM silver)
GROUP BY window_start, device_id
HAVING list_sort(list(ingest_lag_ms))[(95 * count(*) + 99) // 100] > 5000
