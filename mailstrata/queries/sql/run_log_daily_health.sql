WITH entries AS (
    SELECT DISTINCT log_time::DATE AS log_date, * FROM run_log WHERE log_time IS NOT NULL
),
top_errors AS (
    SELECT log_date, log_description AS top_error
    FROM entries
    WHERE log_item = 'Error' AND log_description IS NOT NULL
    GROUP BY log_date, log_description
    QUALIFY row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, log_description) = 1
)
SELECT log_date,
       count(*) FILTER (log_item = 'API call') AS n_api_calls,
       count(*) FILTER (log_item = 'Error') AS n_errors,
       count(*) FILTER (log_item = 'Wait') AS n_waits,
       count(*) FILTER (log_item = 'Timeout') AS n_timeouts,
       count(*) FILTER (log_description = 'File created') AS n_created,
       count(*) FILTER (log_description = 'File overwritten') AS n_overwritten,
       n_errors / nullif(n_api_calls, 0) AS errors_per_call,
       top_error
FROM entries LEFT JOIN top_errors USING (log_date)
GROUP BY log_date, top_error
