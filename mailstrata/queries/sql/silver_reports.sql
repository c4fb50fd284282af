SELECT TRY_CAST(value ->> '$.click_rate' AS DOUBLE) AS click_rate,
       TRY_CAST(value ->> '$.clicks' AS BIGINT) AS clicks,
       TRY_CAST(value ->> '$.open_rate' AS DOUBLE) AS open_rate,
       TRY_CAST(value ->> '$.opens' AS BIGINT) AS opens,
       TRY_CAST(value ->> '$.subscriber_clicks' AS BIGINT) AS subscriber_clicks,
       TRY_CAST(value ->> '$.unique_opens' AS BIGINT) AS unique_opens
FROM (SELECT DISTINCT payload -> '$.report_summary' AS value FROM campaign_lines)
