WITH bad AS (
    SELECT if(entity = 'campaigns', coalesce(table_name, 'campaign'), entity) AS name,
           count(DISTINCT line_id) AS n_lines, min(line_id) AS first_line_id
    FROM field_verdicts
    LEFT JOIN campaign_tables ON json_path = '$._airbyte_data.' || regexp_extract(field, '^(.*)\.', 1)
    WHERE verdict = 'unreadable'
    GROUP BY name
),
sizes AS (
    SELECT table_name AS name,
           if(name = 'campaign', count(value) FILTER (is_initial), count(DISTINCT value) FILTER (is_initial)) AS early,
           if(name = 'campaign', count(value), count(DISTINCT value)) AS complete
    FROM campaign_tables LEFT JOIN campaign_values USING (table_name)
    GROUP BY table_name
    UNION ALL
    SELECT 'email_activity', count(*) FILTER (is_initial), count(*) FROM activity
)
SELECT name AS table_name, if(n_lines > 0, 'failed', 'built') AS status, coalesce(n_lines, 0) AS n_bad_lines,
       first_line_id AS first_bad_line_id, early AS rows_before, if(n_lines > 0, early, complete) AS rows_after
FROM sizes LEFT JOIN bad USING (name)
