SELECT body, count(*) AS n_copies, min(record_id) AS first_record_id,
       min(landed_at)::TIMESTAMP AS first_landed_at, max(landed_at)::TIMESTAMP AS last_landed_at
FROM landing_records
GROUP BY body
HAVING count(*) >= 2
