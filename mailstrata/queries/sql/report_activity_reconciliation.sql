SELECT c.campaign_id,
       c.opens AS reported_opens,
       c.unique_opens AS reported_unique_opens,
       c.clicks AS reported_clicks,
       count(*) FILTER (action = 'open') AS seen_opens,
       count(DISTINCT email_id) FILTER (action = 'open') AS seen_unique_opens,
       count(*) FILTER (action = 'click') AS seen_clicks,
       CASE WHEN c.opens IS NULL OR c.unique_opens IS NULL OR c.clicks IS NULL THEN 'no_report'
            WHEN c.opens = seen_opens AND c.unique_opens = seen_unique_opens AND c.clicks = seen_clicks THEN 'match'
            ELSE 'differs' END AS verdict
FROM current_campaigns c
LEFT JOIN email_events e ON e.campaign_id = c.campaign_id AND coalesce(e.email_timestamp <= c.extracted_at, true)
WHERE campaign_status = 'sent'
GROUP BY c.campaign_id, c.opens, c.unique_opens, c.clicks
