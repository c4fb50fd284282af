SELECT DISTINCT ON (envelope)
       campaign_id, create_time, campaign_status,
       TRY_CAST(payload ->> '$.delivery_status.enabled' AS BOOLEAN) AS delivery_enabled,
       list_name, opens, total_orders,
       payload ->> '$.settings.title' AS title,
       TRY_CAST(payload ->> '$.tracking.html_clicks' AS BOOLEAN) AS html_clicks
FROM campaign_lines
WHERE envelope NOT IN (SELECT envelope FROM campaign_lines WHERE is_initial)
