SELECT
    email_domain,
    round(count(*) / (SELECT count(*) FROM user_versions WHERE is_current) * 100, 2) AS active_users_percentage
FROM user_versions
WHERE is_current AND email_domain = 'postbox.example'
GROUP BY email_domain
