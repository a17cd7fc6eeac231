SELECT country, age_group, count(DISTINCT _id) AS active_users, count(DISTINCT email_domain) AS domains
FROM user_versions
WHERE is_current
GROUP BY ALL
