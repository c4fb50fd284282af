SELECT TRY_CAST(value ->> '$.total_orders' AS BIGINT) AS total_orders,
       TRY_CAST(value ->> '$.total_revenue' AS BIGINT) AS total_revenue,
       TRY_CAST(value ->> '$.total_spent' AS BIGINT) AS total_spent
FROM (SELECT DISTINCT payload -> '$.report_summary.ecommerce' AS value FROM campaign_lines)
