SELECT list_id,
       email_timestamp::DATE AS event_date,
       count(*) AS n_events,
       count(DISTINCT email_id) AS n_recipients,
       count(DISTINCT campaign_id) AS n_campaigns
FROM email_events LEFT JOIN current_campaigns USING (campaign_id)
WHERE action IN ('open', 'click')
GROUP BY list_id, event_date
