WITH RECURSIVE counted AS (FROM states WHERE live AND email_domain IS NOT NULL),
january AS (FROM counted WHERE source_ts <= TIMESTAMP '2026-01-01' AND TIMESTAMP '2026-01-01' < state_until),
february AS (FROM counted WHERE source_ts <= TIMESTAMP '2026-02-01' AND TIMESTAMP '2026-02-01' < state_until),
chances AS (
    SELECT origin, destination, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS chance
    FROM (SELECT _id, email_domain AS origin FROM january)
    JOIN (SELECT _id, email_domain AS destination FROM february) USING (_id)
    GROUP BY origin, destination
),
projected AS (
    SELECT 0 AS month, email_domain, count(*) / (SELECT count(*) FROM february) AS share
    FROM february
    GROUP BY email_domain
    UNION ALL
    SELECT month + 1, coalesce(destination, email_domain), sum(share * coalesce(chance, 1))
    FROM projected LEFT JOIN chances ON origin = email_domain
    WHERE month < 12
    GROUP BY 1, 2
)
SELECT month, email_domain, coalesce(share, 0) AS share
FROM (SELECT DISTINCT CAST(unnest(range(13)) AS INTEGER) AS month, email_domain FROM february)
LEFT JOIN projected USING (month, email_domain)
