WITH stored AS (
    SELECT table_name, bool_or(is_initial)::INT + bool_or(is_above_mark)::INT AS copies, count(*) AS n_campaign_rows
    FROM campaign_values
    WHERE is_initial OR is_above_mark
    GROUP BY table_name, value
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS rows_before,
       count(copies) AS rows_after,
       coalesce(sum(n_campaign_rows) FILTER (copies > 1), 0)::BIGINT AS n_campaign_rows_affected
FROM campaign_tables LEFT JOIN stored USING (table_name)
WHERE table_name <> 'campaign'
GROUP BY table_name
