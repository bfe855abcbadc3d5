SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS n_anomalies,
       count(*) FILTER (WHERE status = 'ALERT') AS n_alert_status
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY event_time) AS incident
    FROM (
        SELECT *, (coalesce(event_time - lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time)
                            > INTERVAL 2 MINUTE, true))::INT AS opens
        FROM anomalies
    )
)
GROUP BY device_id, incident
