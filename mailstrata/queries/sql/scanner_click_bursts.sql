SELECT campaign_id, email_id,
       count(*) AS n_clicks,
       count(*) FILTER (n_urls >= 3) AS n_burst_clicks,
       min(email_timestamp) FILTER (n_urls >= 3) AS first_burst_at
FROM (
    SELECT *,
           count(DISTINCT email_url) OVER (
               PARTITION BY campaign_id, email_id ORDER BY email_timestamp
               RANGE BETWEEN INTERVAL 10 SECOND PRECEDING AND INTERVAL 10 SECOND FOLLOWING
           ) AS n_urls
    FROM email_events
    WHERE action = 'click' AND email_url IS NOT NULL
)
GROUP BY campaign_id, email_id
HAVING n_burst_clicks > 0
