WITH ticks AS (
    SELECT DATE '2026-02-05' + CAST(unnest(['17:20:30', '17:20:50', '18:17:42', '19:30:00']) AS TIME) AS tick_at
),
minutes AS (
    SELECT
        (SELECT min(tick_at) FROM ticks WHERE date_trunc('minute', tick_at) > folder_minute) AS tick_at,
        strftime(folder_minute, 'users/%Y/%m/%d/%H/%M/events-*.jsonl') AS pattern,
        count(*) FILTER (reason IS NULL) AS appended,
        count(*) FILTER (reason IS NULL AND (body ->> 'object') = 'users') AS user_events
    FROM checked_lines
    WHERE folder_minute >= TIMESTAMP '2026-02-05 16:20:00'
        AND folder_minute NOT IN (
            SELECT date_trunc('minute', logical_minute) FROM ingest_runs WHERE run_state = 'success'
        )
    GROUP BY folder_minute
),
rebuilds AS (
    SELECT
        tick_at,
        max(pattern) AS pattern,
        (SELECT count(*) FROM users_cdc WHERE object = 'users')
            + CAST(sum(sum(user_events)) OVER (ORDER BY tick_at) AS BIGINT) AS size
    FROM minutes
    GROUP BY tick_at
    HAVING sum(appended) > 0
)
SELECT *, 'user_report' AS dataset_group, 'lake-team' AS owner
FROM (
    SELECT tick_at, 'users_cdc' AS dataset, pattern AS "glob", appended AS rows_inserted FROM minutes
    UNION ALL SELECT tick_at, 'users', pattern, size FROM rebuilds
    UNION ALL SELECT tick_at, 'users_without_pii', NULL, size FROM rebuilds
)
WHERE tick_at IS NOT NULL
