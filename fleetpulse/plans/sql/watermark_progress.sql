SELECT b.committed_at, b.n_rows, b.n_rows - coalesce(j.n_valid, 0) AS n_invalid,
       coalesce(j.n_late, 0) AS n_late, coalesce(j.n_duplicate, 0) AS n_duplicate, coalesce(j.n_added, 0) AS n_added,
       m.watermark
FROM (SELECT committed_at::TIMESTAMP AS committed_at, count(*) AS n_rows FROM bronze GROUP BY 1) b
LEFT JOIN (
    SELECT committed_at, count(*) AS n_valid, count(*) FILTER (WHERE late) AS n_late,
           count(*) FILTER (WHERE NOT late AND rn > 1) AS n_duplicate,
           count(*) FILTER (WHERE NOT late AND rn = 1) AS n_added
    FROM judged GROUP BY committed_at
) j USING (committed_at)
LEFT JOIN marks m USING (committed_at)
