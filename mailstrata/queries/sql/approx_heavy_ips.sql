SELECT email_ip, count(*) AS n_lines, sum(count(*)) OVER ()::BIGINT AS n_total
FROM activity
WHERE email_ip IS NOT NULL
GROUP BY email_ip
QUALIFY n_lines * 200 >= n_total
