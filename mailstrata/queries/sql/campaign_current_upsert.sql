SELECT campaign_id, line_id, campaign_status, send_time, emails_sent, opens, clicks,
       CASE WHEN is_initial THEN 'unchanged'
            WHEN campaign_id IN (SELECT campaign_id FROM campaign_lines WHERE is_initial) THEN 'updated'
            ELSE 'inserted' END AS change_type
FROM current_campaigns
