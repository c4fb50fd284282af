SELECT action, campaign_id, email_address, email_id, email_ip, list_id, list_is_active, email_timestamp, email_url
FROM activity
WHERE is_above_mark
