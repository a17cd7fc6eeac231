SELECT
    count(*) AS users_with_email,
    count(*) FILTER (addresses > 1) AS address_changers,
    count(*) FILTER (addresses > 1 AND domains = 1) AS same_domain_changers
FROM (
    SELECT count(DISTINCT email) AS addresses, count(DISTINCT email_domain) AS domains
    FROM user_rows
    WHERE live AND email IS NOT NULL
    GROUP BY _id
)
