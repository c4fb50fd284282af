SELECT campaign_id, email_id, action, email_timestamp, email_url,
       count(*) AS n_copies,
       min(arrived_at) AS first_arrived,
       max(arrived_at) AS last_arrived,
       last(email_ip ORDER BY arrived_at, line_id) AS email_ip
FROM sightings
GROUP BY campaign_id, email_id, action, email_timestamp, email_url
