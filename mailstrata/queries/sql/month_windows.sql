SELECT as_of, month_diff,
       (date_trunc('month', as_of) - to_months(month_diff))::TIMESTAMP AS window_start,
       window_start + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS window_end,
       strftime(window_start, '%Y-%m-%dT%H:%M:%S+00:00') AS since_time,
       strftime(window_end, '%Y-%m-%dT%H:%M:%S+00:00') AS before_time,
       strftime(window_start, '%Y%m%dT%H%M%S') || '-' || strftime(window_end, '%Y%m%dT%H%M%S') AS window_id,
       'campaigns' || window_id || '.json' AS file_name
FROM (SELECT DISTINCT log_time::DATE AS as_of, unnest([1, 2]) AS month_diff FROM run_log WHERE log_time IS NOT NULL)
