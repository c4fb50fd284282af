WITH sent AS (
    SELECT list_id, emails_sent AS sends, unique_opens AS openers, total_orders AS orders,
           date_trunc('month', send_time)::DATE AS send_month,
           TRY_CAST(payload ->> '$.report_summary.ecommerce.total_revenue' AS DECIMAL(38, 2)) AS revenue
    FROM current_campaigns
    WHERE campaign_status = 'sent' AND send_time IS NOT NULL
)
SELECT ['list_month', 'list', 'month', 'all'][grouping(list_id, send_month) + 1] AS level,
       list_id, send_month,
       count(*) AS n_campaigns,
       coalesce(sum(sends), 0)::BIGINT AS emails_sent,
       coalesce(sum(openers), 0)::BIGINT AS unique_opens,
       coalesce(sum(orders), 0)::BIGINT AS total_orders,
       coalesce(sum(revenue), 0) AS total_revenue,
       if(emails_sent > 0, unique_opens / emails_sent, NULL) AS open_rate
FROM sent
GROUP BY CUBE (list_id, send_month)
HAVING count(*) > 0
