SELECT list_id, list_name, action,
       count(*) AS n_events,
       count(DISTINCT campaign_id) AS n_campaigns,
       max(email_timestamp) AS last_event
FROM email_events JOIN current_campaigns USING (campaign_id)
GROUP BY list_id, list_name, action
