SELECT TRY_CAST(value ->> '$.ecomm360' AS BOOLEAN) AS ecomm360,
       TRY_CAST(value ->> '$.goal_tracking' AS BOOLEAN) AS goal_tracking,
       TRY_CAST(value ->> '$.html_clicks' AS BOOLEAN) AS html_clicks,
       TRY_CAST(value ->> '$.opens' AS BOOLEAN) AS opens,
       TRY_CAST(value ->> '$.text_clicks' AS BOOLEAN) AS text_clicks
FROM (SELECT DISTINCT payload -> '$.tracking' AS value FROM campaign_lines)
