SELECT DISTINCT ON (envelope)
       action, campaign_id, email_address, email_id, email_ip, list_id, list_is_active, email_timestamp, email_url
FROM activity
WHERE envelope NOT IN (SELECT envelope FROM activity WHERE is_initial)
