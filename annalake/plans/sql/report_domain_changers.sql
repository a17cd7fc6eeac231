SELECT count(*) FILTER (domains > 1) AS total_number_of_users
FROM (SELECT count(DISTINCT email_domain) FILTER (live) AS domains FROM user_rows GROUP BY _id)
