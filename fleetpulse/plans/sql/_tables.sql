-- Shared definitions for the reference SQL (DuckDB): silver, gold and the
-- commit-by-commit stream judgement, over views named like the raw tables.
-- The text round trip of the doubles keeps every value but stops DuckDB from
-- folding isnan() to false from Parquet statistics, which omit NaN.
bronze AS (
    SELECT device_id, site, sensor_type, reading_value::VARCHAR::DOUBLE AS reading_value, unit, status,
           event_time::VARCHAR::DOUBLE AS event_time, committed_at
    FROM sensor_bronze
),
valid AS (
    SELECT device_id, site, sensor_type, reading_value, unit, status,
           make_timestamp(trunc(event_time * 1000000)::BIGINT) AS event_time,
           committed_at::TIMESTAMP AS committed_at
    FROM bronze
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(event_time)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, event_time
                                 ORDER BY committed_at, reading_value, site, sensor_type, unit, status NULLS LAST) AS rn
    FROM valid
),
silver AS (
    SELECT device_id, site, sensor_type, reading_value, unit, status, event_time,
           committed_at AS ingestion_time,
           (epoch_us(committed_at) - epoch_us(event_time)) / 1000.0 AS ingest_lag_ms
    FROM ranked WHERE rn = 1
),
minute_agg AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
           time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
           site, sensor_type,
           avg(reading_value) AS avg_value, min(reading_value) AS min_value, max(reading_value) AS max_value,
           count(*) AS n_readings, count(*) FILTER (WHERE status = 'ALERT') AS n_alerts,
           avg(ingest_lag_ms) AS avg_ingest_lag_ms
    FROM silver GROUP BY ALL
),
breaching AS (
    SELECT *, coalesce(CASE sensor_type WHEN 'temperature' THEN reading_value > 90.0
                                        WHEN 'humidity' THEN reading_value > 85.0
                                        WHEN 'vibration' THEN reading_value > 8.0
                                        WHEN 'pressure' THEN reading_value > 110.0 END, false) AS breach,
              coalesce(status = 'ALERT', false) AS alert
    FROM silver
),
anomalies AS (
    SELECT event_time, ingestion_time, ingest_lag_ms, device_id, site, sensor_type, reading_value, unit, status
    FROM breaching WHERE alert OR breach
),
commits AS (
    SELECT committed_at::TIMESTAMP AS committed_at,
           max(CASE WHEN device_id IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(event_time)
                    THEN make_timestamp(trunc(event_time * 1000000)::BIGINT) END) AS batch_max
    FROM bronze GROUP BY 1
),
marks AS (
    SELECT committed_at,
           max(batch_max) OVER (ORDER BY committed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 2 MINUTE AS watermark
    FROM commits
),
judged AS (
    SELECT r.*, m.watermark, coalesce(r.event_time <= m.watermark, false) AS late
    FROM ranked r JOIN marks m USING (committed_at)
),
stream_silver AS (
    SELECT device_id, site, sensor_type, reading_value, unit, status, event_time,
           committed_at AS ingestion_time,
           (epoch_us(committed_at) - epoch_us(event_time)) / 1000.0 AS ingest_lag_ms
    FROM judged WHERE rn = 1 AND NOT late
),
levels AS (
    SELECT s.device_id, s.site, s.sensor_type, time_bucket(INTERVAL 5 MINUTE, s.event_time) AS period,
           median(s.reading_value) AS level
    FROM silver s JOIN device_fleet f USING (device_id, site, sensor_type)
    WHERE isfinite(s.reading_value)
    GROUP BY ALL
),
site_minutes AS (
    SELECT DISTINCT site, date_trunc('minute', make_timestamp(trunc(event_time * 1000000)::BIGINT)) AS minute
    FROM (SELECT device_id, site, event_time::VARCHAR::DOUBLE AS event_time
          FROM (SELECT device_id, site, event_time FROM sensor_bronze
                UNION ALL SELECT device_id, site, event_time FROM remote_bronze))
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(event_time)
      AND make_timestamp(trunc(event_time * 1000000)::BIGINT) < {as_of}
)
