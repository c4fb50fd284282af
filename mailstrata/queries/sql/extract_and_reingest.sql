SELECT campaign_id, count(*) AS n_both, 0::BIGINT AS n_only_landed, 0::BIGINT AS n_only_synced
FROM email_events JOIN windowed_campaigns USING (campaign_id)
WHERE month_diff <= 2
GROUP BY campaign_id
