SELECT table_name,
       if(table_name = 'campaign', count(value), count(DISTINCT value)) AS n_rows,
       count(DISTINCT value) AS n_keys,
       0::BIGINT AS n_unresolved
FROM campaign_tables LEFT JOIN campaign_values USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'email_activity', count(*), count(DISTINCT envelope), 0 FROM activity
