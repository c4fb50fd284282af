WITH leavers AS (
    SELECT payload ->> '$.campaign_id' AS campaign_id, payload ->> '$.email_id' AS email_id, min(arrived_at) AS known_at
    FROM raw WHERE entity = 'unsubscribes' AND campaign_id IS NOT NULL AND email_id IS NOT NULL
    GROUP BY ALL
),
mailed AS (
    SELECT DISTINCT campaign_id, email_id, c.list_id, send_time
    FROM activity JOIN current_campaigns c USING (campaign_id)
),
judged AS (
    SELECT l.campaign_id, count(m.email_id) > 0 AS is_mailed_again
    FROM leavers l
    LEFT JOIN current_campaigns c ON c.campaign_id = l.campaign_id
    LEFT JOIN mailed m ON m.email_id = l.email_id AND m.list_id = c.list_id
                      AND m.campaign_id <> l.campaign_id AND m.send_time > l.known_at
    GROUP BY l.campaign_id, l.email_id
)
SELECT campaign_id, list_id, emails_sent, count(is_mailed_again) AS n_unsubscribed,
       CASE WHEN emails_sent > 0 THEN n_unsubscribed / emails_sent END AS unsubscribe_rate,
       count(*) FILTER (is_mailed_again) AS n_mailed_again
FROM current_campaigns FULL JOIN judged USING (campaign_id)
WHERE campaign_status = 'sent' OR is_mailed_again IS NOT NULL
GROUP BY campaign_id, list_id, emails_sent
