WITH gaps AS (
    SELECT *, email_timestamp - lag(email_timestamp) OVER (PARTITION BY email_id ORDER BY email_timestamp) AS gap
    FROM email_events
    WHERE action IN ('open', 'click')
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY email_id ORDER BY email_timestamp)
               AS session_no
    FROM gaps
)
SELECT email_id,
       min(email_timestamp) AS session_start,
       max(email_timestamp) AS session_end,
       count(*) FILTER (action = 'open') AS opens,
       count(*) FILTER (action = 'click') AS clicks,
       count(DISTINCT campaign_id) AS n_campaigns
FROM numbered
GROUP BY email_id, session_no
