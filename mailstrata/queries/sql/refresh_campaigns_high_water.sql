SELECT table_name,
       count(DISTINCT row_identity) FILTER (is_initial) AS rows_before,
       count(DISTINCT row_identity) FILTER (is_above_mark) AS rows_appended,
       count(DISTINCT value) FILTER (is_initial OR is_above_mark) AS n_keys_after
FROM (
    SELECT *, if(table_name = 'campaign', line_id::VARCHAR, value) AS row_identity
    FROM campaign_tables LEFT JOIN campaign_values USING (table_name)
)
GROUP BY table_name
