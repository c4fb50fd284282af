WITH active AS (
    SELECT DISTINCT email_id,
           date_trunc('month', min(email_timestamp) OVER (PARTITION BY email_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, email_timestamp::DATE) AS months_since
    FROM email_events
    WHERE action IN ('open', 'click') AND email_timestamp < TIMESTAMP '2025-07-15'
),
grid AS (
    SELECT cohort_month,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-07-01')))::INTEGER AS months_since,
           count(DISTINCT email_id) AS cohort_size
    FROM active
    GROUP BY cohort_month
)
SELECT cohort_month, grid.months_since, cohort_size, count(email_id) AS n_active, n_active / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort_month, months_since)
GROUP BY cohort_month, grid.months_since, cohort_size
