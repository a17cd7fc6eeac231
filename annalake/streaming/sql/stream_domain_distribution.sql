SELECT email_domain, count(*) AS number_of_users, count(*) / (SELECT count(*) FROM live_users) AS share
FROM live_users
GROUP BY email_domain
