SELECT TRY_CAST(value ->> '$.can_cancel' AS BOOLEAN) AS can_cancel,
       TRY_CAST(value ->> '$.emails_canceled' AS BIGINT) AS emails_canceled,
       TRY_CAST(value ->> '$.emails_sent' AS BIGINT) AS emails_sent,
       TRY_CAST(value ->> '$.enabled' AS BOOLEAN) AS enabled,
       value ->> '$.status' AS status
FROM (SELECT DISTINCT payload -> '$.delivery_status' AS value FROM campaign_lines)
