SELECT date_trunc('month', email_timestamp)::DATE AS activity_month,
       count(*) AS n_rows, count(DISTINCT envelope) AS n_keys,
       min(email_timestamp) AS first_time, max(email_timestamp) AS last_time
FROM activity
GROUP BY activity_month
