SELECT a.line_id, a.campaign_id, a.action, a.email_timestamp,
       c.line_id AS campaign_line_id, c.campaign_status, c.opens AS reported_opens
FROM activity a
LEFT JOIN campaign_lines c ON c.campaign_id = a.campaign_id AND c.extracted_at <= a.email_timestamp
QUALIFY row_number() OVER (PARTITION BY a.line_id ORDER BY c.extracted_at DESC, c.line_id DESC) = 1
