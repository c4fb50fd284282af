SELECT nullif(lower(trim(regexp_extract(email_address, '@([^@]*)$', 1), ' ')), '') AS domain,
       count(DISTINCT (campaign_id, email_id)) AS n_emails,
       count(DISTINCT (campaign_id, email_id)) FILTER (action = 'bounce') AS n_bounced,
       count(DISTINCT (campaign_id, email_id)) FILTER (action = 'open') AS n_opened,
       n_bounced / n_emails AS bounce_share
FROM activity
WHERE campaign_id IS NOT NULL AND email_id IS NOT NULL AND action IN ('open', 'click', 'bounce')
GROUP BY domain
