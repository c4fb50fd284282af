SELECT entity,
       arrived_at::DATE AS arrival_date,
       count(*) AS n_rows,
       count(DISTINCT file_path) AS n_files,
       min(record_time) AS oldest_time,
       max(record_time) AS newest_time
FROM raw
WHERE entity IN ('campaigns', 'email_activity')
GROUP BY entity, arrival_date
