SELECT campaign_id,
       date_trunc('hour', email_timestamp) AS hour_start,
       count(*) FILTER (action = 'open') AS opens,
       count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'bounce') AS bounces
FROM email_events
WHERE action IN ('open', 'click', 'bounce')
GROUP BY campaign_id, hour_start
