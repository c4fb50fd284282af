SELECT log_item AS file_path,
       count(*) AS n_writes,
       max(log_time) AS last_written,
       CASE WHEN file_text IS NULL THEN 'missing' WHEN file_text = '' THEN 'empty' ELSE 'present' END AS file_state
FROM (SELECT DISTINCT * FROM run_log) LEFT JOIN landing_files ON landing_files.file_path = log_item
WHERE log_description IN ('File created', 'File overwritten') AND log_item IS NOT NULL
GROUP BY log_item, file_state
