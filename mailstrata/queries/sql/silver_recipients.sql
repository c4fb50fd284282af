SELECT value ->> '$.list_id' AS list_id,
       TRY_CAST(value ->> '$.list_is_active' AS BOOLEAN) AS list_is_active,
       value ->> '$.list_name' AS list_name,
       TRY_CAST(value ->> '$.recipient_count' AS BIGINT) AS recipient_count
FROM (SELECT DISTINCT payload -> '$.recipients' AS value FROM campaign_lines)
