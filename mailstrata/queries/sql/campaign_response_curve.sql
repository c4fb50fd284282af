SELECT campaign_id, day_no,
       count(*) FILTER (delay // 86400 = day_no) AS new_openers,
       count(*) FILTER (delay // 86400 <= day_no) AS total_openers,
       total_openers / nullif(count(delay), 0) AS share_of_final
FROM (
    SELECT campaign_id, unnest(range(14))::INTEGER AS day_no
    FROM current_campaigns
    WHERE campaign_status = 'sent' AND send_time IS NOT NULL
)
LEFT JOIN open_delays USING (campaign_id)
GROUP BY campaign_id, day_no
