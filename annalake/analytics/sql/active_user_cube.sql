SELECT
    CAST(grouping(country, age_group, email_domain) AS INTEGER) AS rolled_up,
    country, age_group, email_domain,
    count(*) AS current_rows,
    count(DISTINCT _id) AS users
FROM user_versions
WHERE is_current
GROUP BY CUBE (country, age_group, email_domain)
HAVING count(*) > 0
