SELECT payload ->> '$.archive_url' AS campaign_archive_url,
       payload ->> '$.content_type' AS content_type,
       create_time, emails_sent, campaign_id,
       payload ->> '$.long_archive_url' AS campaign_long_archive_url,
       TRY_CAST(payload ->> '$.needs_block_refresh' AS BOOLEAN) AS needs_block_refresh,
       TRY_CAST(payload ->> '$.resendable' AS BOOLEAN)::BIGINT AS resendable,
       send_time, campaign_status,
       payload ->> '$.type' AS campaign_type,
       TRY_CAST(payload ->> '$.web_id' AS BIGINT) AS web_id
FROM campaign_lines
