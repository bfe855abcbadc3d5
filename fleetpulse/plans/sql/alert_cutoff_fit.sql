WITH rows AS (
    SELECT sensor_type, reading_value, status = 'ALERT' AS pos
    FROM silver
    WHERE sensor_type IN ('temperature', 'humidity', 'vibration', 'pressure')
      AND status IN ('ALERT', 'WARN', 'OK') AND NOT isnan(reading_value)
),
per_value AS (
    SELECT sensor_type, reading_value, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n
    FROM rows GROUP BY ALL
),
scored AS (
    SELECT sensor_type, reading_value,
           sum(p) OVER w_le + (sum(n) OVER w_all - sum(n) OVER w_le) AS errors,
           sum(p) OVER w_all AS n_pos, sum(n) OVER w_all AS n_neg
    FROM per_value
    WINDOW w_le AS (PARTITION BY sensor_type ORDER BY reading_value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           w_all AS (PARTITION BY sensor_type)
)
SELECT sensor_type, arg_min(reading_value, (errors, reading_value)) AS cutoff,
       any_value(n_pos)::BIGINT AS n_pos, any_value(n_neg)::BIGINT AS n_neg, min(errors)::BIGINT AS n_errors,
       CASE sensor_type WHEN 'temperature' THEN 90.0 WHEN 'humidity' THEN 85.0 WHEN 'vibration' THEN 8.0 WHEN 'pressure' THEN 110.0 END::DOUBLE AS threshold
FROM scored
GROUP BY sensor_type
