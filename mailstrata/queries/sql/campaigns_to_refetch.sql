SELECT fetched_for AS campaign_id, 'broken_lines' AS reason, count(*) AS n_lines
FROM lines
WHERE is_broken AND fetched_for IS NOT NULL
GROUP BY fetched_for
UNION ALL
SELECT campaign_id, 'unknown_campaign', count(*)
FROM activity ANTI JOIN current_campaigns USING (campaign_id)
WHERE campaign_id IS NOT NULL
GROUP BY campaign_id
UNION ALL
SELECT campaign_id, 'no_activity', 0
FROM current_campaigns ANTI JOIN activity USING (campaign_id)
WHERE campaign_status = 'sent' AND emails_sent > 0
