SELECT window_id, activity.line_id, campaign_id, email_id, action, email_timestamp, email_url
FROM activity JOIN windowed_campaigns USING (campaign_id)
WHERE month_diff <= 2
