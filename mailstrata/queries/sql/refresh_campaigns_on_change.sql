SELECT table_name, count(DISTINCT value) AS n_rows, count(DISTINCT value) AS n_keys
FROM campaign_tables LEFT JOIN campaign_values USING (table_name)
GROUP BY table_name
