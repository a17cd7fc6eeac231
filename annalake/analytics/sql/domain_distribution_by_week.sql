SELECT
    week_start,
    email_domain,
    count(*) AS number_of_users,
    count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
FROM (SELECT DISTINCT CAST(date_trunc('week', source_ts) AS DATE) AS week_start FROM states)
JOIN states ON live AND source_ts < week_start + 7 AND week_start + 7 <= state_until
GROUP BY week_start, email_domain
