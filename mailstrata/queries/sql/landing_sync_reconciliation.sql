WITH landed AS (
    SELECT DISTINCT campaign_id, email_id, action, email_timestamp, email_url
    FROM landed_activity
    WHERE campaign_id IS NOT NULL AND email_id IS NOT NULL AND action IS NOT NULL AND email_timestamp IS NOT NULL
)
SELECT campaign_id,
       count(*) FILTER (route = 'both') AS n_both,
       count(*) FILTER (route = 'landed') AS n_only_landed,
       count(*) FILTER (route = 'synced') AS n_only_synced
FROM (
    SELECT campaign_id, 'both' AS route FROM (FROM landed INTERSECT FROM email_events)
    UNION ALL SELECT campaign_id, 'landed' FROM (FROM landed EXCEPT FROM email_events)
    UNION ALL SELECT campaign_id, 'synced' FROM (FROM email_events EXCEPT FROM landed)
)
GROUP BY campaign_id
