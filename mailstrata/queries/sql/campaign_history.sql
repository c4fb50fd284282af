WITH compared AS (
    SELECT *,
           (campaign_status, emails_sent, opens, clicks) IS DISTINCT FROM
               lag((campaign_status, emails_sent, opens, clicks))
               OVER (PARTITION BY campaign_id ORDER BY extracted_at, line_id) AS is_change
    FROM campaign_lines
    WHERE campaign_id IS NOT NULL AND extracted_at IS NOT NULL
),
numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY campaign_id ORDER BY extracted_at, line_id)::INT AS version_no
    FROM compared
)
SELECT campaign_id, version_no, campaign_status, emails_sent, opens, clicks,
       min(extracted_at) AS valid_from,
       lead(min(extracted_at)) OVER (PARTITION BY campaign_id ORDER BY version_no) AS valid_to,
       count(*) AS n_lines
FROM numbered
GROUP BY campaign_id, version_no, campaign_status, emails_sent, opens, clicks
