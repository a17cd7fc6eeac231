SELECT *, number_of_users / total_users AS percentage
FROM (
    SELECT
        email_domain,
        count(*) AS number_of_users,
        (SELECT count(*) FROM user_versions WHERE is_current) AS total_users
    FROM user_versions
    WHERE is_current
    GROUP BY email_domain
)
ORDER BY email_domain NULLS LAST
