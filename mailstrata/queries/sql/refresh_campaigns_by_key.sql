SELECT table_name,
       count(DISTINCT if(table_name = 'campaign', line_id::VARCHAR, value)) FILTER (is_initial) AS rows_before,
       count(DISTINCT value) - count(DISTINCT value) FILTER (is_initial) AS rows_appended,
       rows_before + rows_appended AS rows_after
FROM campaign_tables LEFT JOIN campaign_values USING (table_name)
GROUP BY table_name
