WITH timed AS (
    SELECT *, min(email_timestamp) FILTER (action = 'open') OVER (PARTITION BY campaign_id, email_id) AS first_open
    FROM email_events
)
SELECT campaign_id, emails_sent,
       count(*) FILTER (action = 'open') AS opens,
       count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'bounce') AS bounces,
       count(DISTINCT email_id) FILTER (action = 'open') AS unique_opens,
       count(DISTINCT email_id) FILTER (action = 'click') AS unique_clicks,
       if(emails_sent > 0, unique_opens / emails_sent, NULL) AS open_rate,
       if(emails_sent > 0, unique_clicks / emails_sent, NULL) AS click_rate,
       count(DISTINCT email_id) FILTER (action = 'click' AND email_timestamp >= first_open) / nullif(unique_opens, 0)
           AS click_to_open
FROM (SELECT campaign_id, emails_sent FROM current_campaigns WHERE campaign_status = 'sent')
LEFT JOIN timed USING (campaign_id)
GROUP BY campaign_id, emails_sent
