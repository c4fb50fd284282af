WITH earlier AS (
    SELECT *, action IN ('open', 'click') AS engaged FROM email_events WHERE email_timestamp < TIMESTAMP '2025-07-15'
),
best_hours AS (
    SELECT email_id, hour(email_timestamp)::INTEGER AS best_hour
    FROM earlier
    WHERE engaged
    GROUP BY email_id, best_hour
    QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY count(*) DESC, best_hour) = 1
)
SELECT email_id,
       count(*) FILTER (action = 'open') AS opens,
       count(*) FILTER (action = 'click') AS clicks,
       count(*) FILTER (action = 'bounce') AS bounces,
       count(DISTINCT campaign_id) FILTER (engaged) AS n_campaigns,
       min(email_timestamp) FILTER (engaged) AS first_engaged,
       max(email_timestamp) FILTER (engaged) AS last_engaged,
       (DATE '2025-07-15' - last_engaged::DATE)::INTEGER AS days_inactive,
       best_hour
FROM earlier LEFT JOIN best_hours USING (email_id)
GROUP BY email_id, best_hour
