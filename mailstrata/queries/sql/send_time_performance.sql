WITH slots AS (
    SELECT isodow(send_time)::INTEGER AS send_weekday,
           hour(send_time)::INTEGER AS send_hour,
           count(*) AS n_campaigns,
           sum(emails_sent)::BIGINT AS emails_sent,
           coalesce(sum(n_openers), 0)::BIGINT AS n_openers
    FROM current_campaigns c
    LEFT JOIN (SELECT campaign_id, count(*) AS n_openers FROM open_delays WHERE delay < 86400 GROUP BY campaign_id)
        USING (campaign_id)
    WHERE campaign_status = 'sent' AND send_time IS NOT NULL AND c.emails_sent > 0
    GROUP BY send_weekday, send_hour
)
SELECT *,
       n_openers / emails_sent AS open_rate,
       open_rate / nullif(sum(n_openers) OVER () / sum(emails_sent) OVER (), 0) AS lift
FROM slots
