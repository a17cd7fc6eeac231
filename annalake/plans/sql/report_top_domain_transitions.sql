SELECT from_domain, email_domain AS to_domain, count(*) AS transition_count
FROM (
    SELECT email_domain, lag(email_domain IGNORE NULLS) OVER (PARTITION BY _id ORDER BY log_no) AS from_domain
    FROM user_rows
    WHERE live
)
WHERE from_domain <> email_domain
GROUP BY ALL
ORDER BY transition_count DESC, from_domain, to_domain
LIMIT 5
