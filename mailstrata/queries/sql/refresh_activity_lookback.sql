WITH envelopes AS (
    SELECT record_time, mark, count(*) FILTER (is_initial) AS n_stored,
           n_stored = 0 AND coalesce(record_time >= mark - INTERVAL 14 DAY, record_time IS NOT NULL) AS is_appended
    FROM marked WHERE entity = 'email_activity'
    GROUP BY envelope, record_time, mark
)
SELECT record_time::DATE AS activity_date,
       sum(n_stored)::BIGINT AS rows_before,
       sum(n_stored + is_appended::INTEGER)::BIGINT AS rows_after,
       count(*) FILTER (is_appended) AS n_appended,
       count(*) FILTER (is_appended AND record_time <= mark) AS n_recovered,
       count(*) FILTER (n_stored = 0 AND NOT is_appended) AS n_left_out
FROM envelopes
GROUP BY activity_date
