SELECT reason, count(*) AS n_records, count(DISTINCT source_file) AS n_files,
       min(landed_at)::TIMESTAMP AS first_landed_at, max(landed_at)::TIMESTAMP AS last_landed_at
FROM ({ingest_validate}) AS v JOIN landing_records USING (record_id)
GROUP BY reason
