WITH days AS (
    SELECT
        CAST(unnest(generate_series(date_trunc('day', min(source_ts)), max(source_ts), INTERVAL 1 DAY)) AS DATE) AS day
    FROM user_changes
),
alive AS (SELECT day, _id FROM days JOIN states ON live AND source_ts < day + 1 AND day + 1 <= state_until),
compared AS (
    SELECT day, today._id IS NOT NULL AS is_alive, yesterday._id IS NOT NULL AS was_alive
    FROM alive AS today FULL JOIN (SELECT day + 1 AS day, _id FROM alive) AS yesterday USING (day, _id)
)
SELECT
    day,
    count(*) FILTER (is_alive) AS active_users,
    count(*) FILTER (is_alive AND NOT was_alive) AS gained,
    count(*) FILTER (was_alive AND NOT is_alive) AS lost
FROM days LEFT JOIN compared USING (day)
GROUP BY day
