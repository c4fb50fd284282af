SELECT source_table, file_path,
       regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
       regexp_extract(file_path, '[^/]*$') AS file_name,
       sum(n_bytes)::BIGINT AS n_bytes,
       max(modified_at) AS modified_at
FROM (
    SELECT 'landing_files' AS source_table, file_path, strlen(file_text) AS n_bytes, modified_at FROM landing_files
    UNION ALL SELECT 'stage_campaigns', file_path, strlen(json_data) + 1, arrived_at FROM stage_campaigns
    UNION ALL SELECT 'stage_email_activity', file_path, strlen(json_data) + 1, arrived_at FROM stage_email_activity
    UNION ALL SELECT 'stage_others', file_path, strlen(json_data) + 1, arrived_at FROM stage_others
)
GROUP BY source_table, file_path
