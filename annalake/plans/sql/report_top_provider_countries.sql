SELECT country, count(*) AS number_of_users
FROM user_versions
WHERE is_current AND email_domain = 'postbox.example'
GROUP BY ALL
ORDER BY number_of_users DESC, country NULLS LAST
LIMIT 3
