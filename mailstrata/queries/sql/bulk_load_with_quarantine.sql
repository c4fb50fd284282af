SELECT entity, file_path,
       count(*) AS n_lines,
       count(envelope) AS n_loaded,
       count(*) FILTER (is_blank) AS n_blank,
       count(*) FILTER (is_broken) AS n_rejected,
       CASE WHEN n_rejected = 0 THEN 'loaded' WHEN n_loaded = 0 THEN 'failed' ELSE 'partial' END AS status
FROM lines
GROUP BY entity, file_path
