WITH RECURSIVE arrivals AS (
    SELECT entity, record_time,
           date_trunc('month', arrived_at)::DATE AS arrival_month,
           dense_rank() OVER (PARTITION BY entity ORDER BY arrival_month) AS step
    FROM raw
    WHERE entity IN ('campaigns', 'email_activity')
),
refreshes AS (
    SELECT entity, step, arrival_month, count(*) AS n_arrived, count(*) AS n_appended, max(record_time) AS mark_after
    FROM arrivals
    WHERE step = 1
    GROUP BY entity, step, arrival_month
    UNION ALL
    SELECT a.entity, a.step, a.arrival_month, count(*),
           count(*) FILTER (record_time > r.mark_after),
           coalesce(max(record_time) FILTER (record_time > r.mark_after), r.mark_after)
    FROM refreshes r JOIN arrivals a ON a.entity = r.entity AND a.step = r.step + 1
    GROUP BY a.entity, a.step, a.arrival_month, r.mark_after
)
SELECT entity, arrival_month, n_arrived, n_appended, n_arrived - n_appended AS n_left_out, mark_after
FROM refreshes
