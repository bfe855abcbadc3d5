SELECT r.site, m.minute AS window_start,
       (SELECT max(p.minute) FROM site_minutes p WHERE p.site = r.site AND p.minute < m.minute) AS last_window_start
FROM (
    SELECT site, min(minute) AS first_minute FROM site_minutes GROUP BY site
    HAVING count(*) >= 10 AND 2 * count(*) >= date_diff('minute', min(minute), max(minute)) + 1
) r
JOIN (SELECT unnest(generate_series(TIMESTAMP '2026-03-01', {as_of} - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS minute) m
  ON m.minute > r.first_minute
WHERE NOT EXISTS (SELECT 1 FROM site_minutes p WHERE p.site = r.site AND p.minute = m.minute)
