SELECT sensor_type, count(*) AS n_readings,
       count(*) FILTER (WHERE alert) AS n_alert,
       count(*) FILTER (WHERE breach) AS n_breach,
       count(*) FILTER (WHERE alert AND breach) AS n_both,
       count(*) FILTER (WHERE alert AND NOT breach) AS n_alert_only,
       count(*) FILTER (WHERE breach AND NOT alert) AS n_breach_only
FROM breaching
GROUP BY sensor_type
