SELECT minute_start, max(n_rows) AS n_rows,
       min(latency_s) FILTER (WHERE upto >= (50 * n_rows + 99) // 100) AS p50_s,
       min(latency_s) FILTER (WHERE upto >= (95 * n_rows + 99) // 100) AS p95_s,
       max(n_rows_so_far) AS n_rows_so_far,
       min(latency_s) FILTER (WHERE upto_so_far >= (50 * n_rows_so_far + 99) // 100) AS p50_so_far_s,
       min(latency_s) FILTER (WHERE upto_so_far >= (95 * n_rows_so_far + 99) // 100) AS p95_so_far_s
FROM (SELECT *, sum(n) OVER (PARTITION BY minute_start) AS n_rows,
             sum(n) OVER (PARTITION BY minute_start ORDER BY latency_s) AS upto,
             sum(so_far) OVER (PARTITION BY minute_start) AS n_rows_so_far,
             sum(so_far) OVER (PARTITION BY minute_start ORDER BY latency_s) AS upto_so_far
      FROM (SELECT minute_start, latency_s, coalesce(n, 0) AS n,
                   sum(coalesce(n, 0)) OVER (PARTITION BY latency_s ORDER BY minute_start) AS so_far
            FROM (SELECT DISTINCT time_bucket(INTERVAL 1 MINUTE, ingestion_time) AS minute_start FROM silver)
            CROSS JOIN (SELECT DISTINCT epoch_us(ingestion_time) // 1000000 - epoch_us(event_time) // 1000000 AS latency_s FROM silver)
            LEFT JOIN (SELECT time_bucket(INTERVAL 1 MINUTE, ingestion_time) AS minute_start,
                              epoch_us(ingestion_time) // 1000000 - epoch_us(event_time) // 1000000 AS latency_s, count(*) AS n
                       FROM silver GROUP BY ALL) counts USING (minute_start, latency_s)))
GROUP BY minute_start
