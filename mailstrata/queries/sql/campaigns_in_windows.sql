SELECT campaign_id, month_diff, window_id, send_time, campaign_status, emails_sent
FROM windowed_campaigns
WHERE month_diff <= 2
