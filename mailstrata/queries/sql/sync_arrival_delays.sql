SELECT entity,
       (arrived_at::DATE - record_time::DATE)::INTEGER AS days_late,
       count(*) AS n_records,
       sum(count(*)) OVER (PARTITION BY entity ORDER BY days_late) / sum(count(*)) OVER (PARTITION BY entity)
           AS share_arrived
FROM raw
WHERE record_time IS NOT NULL
GROUP BY entity, days_late
