SELECT c.campaign_id, c.email_id,
       c.email_timestamp AS click_time,
       c.email_url,
       max(o.email_timestamp) AS open_time,
       date_diff('microsecond', open_time, c.email_timestamp) // 1000000 AS seconds_to_click
FROM email_events c
LEFT JOIN email_events o
       ON o.action = 'open' AND o.campaign_id = c.campaign_id AND o.email_id = c.email_id
      AND o.email_timestamp BETWEEN c.email_timestamp - INTERVAL 24 HOUR AND c.email_timestamp
WHERE c.action = 'click'
GROUP BY c.campaign_id, c.email_id, c.email_timestamp, c.email_url
