SELECT list_id,
       row_number() OVER (PARTITION BY list_id ORDER BY n_clickers DESC, n_clicks DESC, link)::INTEGER AS link_rank,
       link, n_clickers, n_clicks
FROM (
    SELECT list_id,
           regexp_extract(email_url, '^[^?#]*') AS link,
           count(DISTINCT email_id) AS n_clickers,
           count(*) AS n_clicks
    FROM email_events JOIN current_campaigns USING (campaign_id)
    WHERE action = 'click' AND email_url IS NOT NULL AND list_id IS NOT NULL
    GROUP BY list_id, link
)
QUALIFY link_rank <= 10
