SELECT device_id, count(*) AS n_readings, count(DISTINCT site) AS n_sites,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM silver
WHERE device_id NOT IN (SELECT device_id FROM device_fleet)
GROUP BY device_id
