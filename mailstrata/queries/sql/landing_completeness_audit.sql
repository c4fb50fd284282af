WITH expected AS (
    SELECT regexp_extract(file_path, '^data/campaign/campaigns(\d{8}T\d{6}-\d{8}T\d{6})', 1) AS window_id,
           campaign_id,
           count(*) AS n_listings,
           'data/email/emailcampaign' || campaign_id || '_' || window_id || '.json' AS expected_path
    FROM listed_campaigns
    WHERE window_id <> '' AND campaign_id IS NOT NULL
    GROUP BY window_id, campaign_id
)
SELECT expected.*,
       CASE WHEN file_path IS NULL THEN 'missing'
            WHEN file_text = '' THEN 'empty'
            WHEN NOT json_valid(file_text) THEN 'invalid'
            ELSE 'ok' END AS file_state
FROM expected LEFT JOIN landing_files ON file_path = expected_path
