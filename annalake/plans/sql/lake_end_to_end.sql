-- bronze: FROM landed WHERE folder_minute >= TIMESTAMP '2026-02-05 16:20:00'
WITH present AS (FROM user_versions WHERE is_current),
at_provider AS (FROM present WHERE email_domain = 'postbox.example'),
per_user AS (
    SELECT
        count(*) AS events,
        count(DISTINCT email_domain) FILTER (live) AS domains,
        floor(epoch(max(source_ts)) / 60) - floor(epoch(min(source_ts)) / 60) AS span
    FROM user_rows
    GROUP BY _id
),
steps AS (
    SELECT lag(email_domain IGNORE NULLS) OVER (PARTITION BY _id ORDER BY log_no) AS origin, email_domain
    FROM user_rows
    WHERE live
)
SELECT
    'report_active_users' AS report,
    CAST(NULL AS VARCHAR) AS label_1,
    CAST(NULL AS VARCHAR) AS label_2,
    CAST(count(DISTINCT _id) AS DOUBLE) AS value
FROM present
UNION ALL
SELECT 'report_provider_share', email_domain, NULL, round(count(*) / (SELECT count(*) FROM present) * 100, 2)
FROM at_provider
GROUP BY email_domain
UNION ALL
SELECT 'report_domain_distribution', email_domain, NULL, count(*) FROM present GROUP BY email_domain
UNION ALL (
    SELECT 'report_top_provider_countries', country, NULL, count(*)
    FROM at_provider
    GROUP BY country
    ORDER BY 4 DESC, 2
    LIMIT 3
)
UNION ALL
SELECT 'report_domain_changers', NULL, NULL, count(*) FROM per_user WHERE domains > 1
UNION ALL (
    SELECT 'report_top_domain_transitions', origin, email_domain, count(*)
    FROM steps
    WHERE origin <> email_domain
    GROUP BY origin, email_domain
    ORDER BY 4 DESC, 2, 3
    LIMIT 5
)
UNION ALL
SELECT 'report_average_event_span', NULL, NULL, round(avg(span), 2) FROM per_user WHERE events > 1
