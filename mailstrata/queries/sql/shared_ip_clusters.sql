WITH RECURSIVE private_uses AS (
    SELECT * FROM (SELECT DISTINCT email_id, email_ip FROM activity WHERE email_id IS NOT NULL AND email_ip <> '')
    QUALIFY count(*) OVER (PARTITION BY email_ip) <= 20
),
reachable(email_id, other) AS (
    SELECT email_id, email_id FROM activity WHERE email_id IS NOT NULL
    UNION
    SELECT r.email_id, b.email_id
    FROM reachable r JOIN private_uses a ON a.email_id = r.other JOIN private_uses b USING (email_ip)
)
SELECT email_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY email_id
