SELECT campaign_id, campaign_status,
       payload ->> '$.type' AS campaign_type,
       send_time, emails_sent,
       payload ->> '$.delivery_status.status' AS delivery_state,
       TRY_CAST(payload ->> '$.delivery_status.emails_canceled' AS BIGINT) AS emails_canceled,
       list_id, list_name,
       TRY_CAST(payload ->> '$.recipients.recipient_count' AS BIGINT) AS recipient_count,
       open_rate,
       TRY_CAST(payload ->> '$.report_summary.click_rate' AS DOUBLE) AS click_rate,
       unique_opens, total_orders,
       TRY_CAST(payload ->> '$.report_summary.ecommerce.total_revenue' AS BIGINT) AS total_revenue,
       payload ->> '$.settings.title' AS title,
       payload ->> '$.settings.subject_line' AS subject_line,
       TRY_CAST(payload ->> '$.settings.template_id' AS BIGINT) AS template_id,
       TRY_CAST(payload ->> '$.tracking.opens' AS BOOLEAN) AS tracks_opens,
       TRY_CAST(payload ->> '$.tracking.html_clicks' AS BOOLEAN) AS html_clicks
FROM campaign_lines
