WITH cohorts AS (
    SELECT _id, CAST(date_trunc('week', min(source_ts)) AS DATE) AS cohort_week
    FROM states
    WHERE change_type = 'INSERT'
    GROUP BY _id
),
checks AS (
    SELECT
        *,
        CAST(unnest(range(((SELECT CAST(max(source_ts) AS DATE) FROM states) - cohort_week) // 7 + 1)) AS INTEGER)
            AS weeks_since
    FROM cohorts
)
SELECT
    cohort_week,
    weeks_since,
    count(*) AS cohort_users,
    count(*) FILTER (live) AS retained_users,
    retained_users / cohort_users AS retention
FROM checks
LEFT JOIN states
    ON states._id = checks._id
    AND source_ts < cohort_week + 7 * (weeks_since + 1)
    AND cohort_week + 7 * (weeks_since + 1) <= state_until
GROUP BY cohort_week, weeks_since
