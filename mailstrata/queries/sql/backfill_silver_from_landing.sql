WITH entries AS (
    SELECT file_path, response_index, generate_subscripts(listed, 1) AS position, unnest(listed) AS entry
    FROM (SELECT *, json_extract(response, '$.campaigns[*]') AS listed FROM responses WHERE folder = 'data/campaign')
),
added AS (
    SELECT campaign_id, true AS is_added,
           entry ->> '$.settings.title' AS title, entry ->> '$.recipients.list_name' AS list_name
    FROM (SELECT *, entry ->> '$.id' AS campaign_id FROM entries JOIN landing_files USING (file_path))
    WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM current_campaigns)
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id ORDER BY modified_at DESC, file_path DESC, response_index DESC, position DESC) = 1
),
gained AS (
    SELECT campaign_id, count(*) AS n_added
    FROM (SELECT campaign_id, email_id, action, email_timestamp, email_url FROM landed_activity
          WHERE campaign_id IS NOT NULL AND email_id IS NOT NULL AND action IS NOT NULL AND email_timestamp IS NOT NULL
          EXCEPT SELECT * FROM email_events)
    GROUP BY campaign_id
)
SELECT campaign_id, coalesce(is_added, false) AS campaign_added, title, list_name,
       coalesce(n_added, 0) AS n_events_added, coalesce(n_added, 0) + coalesce(n_synced, 0) AS activity_rows_after
FROM added
FULL JOIN gained USING (campaign_id)
LEFT JOIN (SELECT campaign_id, count(*) AS n_synced FROM activity GROUP BY campaign_id) USING (campaign_id)
