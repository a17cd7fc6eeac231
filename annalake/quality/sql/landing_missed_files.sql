WITH files AS (
    SELECT
        file_path,
        folder_minute,
        max(landed_at) AS landed_at,
        count(*) FILTER (reason IS NULL AND known.uuid IS NULL) AS missing_lines
    FROM checked_lines LEFT JOIN (SELECT DISTINCT uuid FROM users_cdc) AS known ON known.uuid = (body ->> 'uuid')
    WHERE folder_minute BETWEEN TIMESTAMP '2026-02-05 16:20:00' AND (SELECT max(logical_minute) FROM ingest_runs)
    GROUP BY file_path, folder_minute
)
SELECT
    file_path,
    folder_minute,
    missing_lines,
    CASE
        WHEN count(attempt_id) = 0 THEN 'never_run'
        WHEN bool_or(run_state = 'success' AND started_at >= landed_at) THEN 'unexplained'
        WHEN bool_or(run_state = 'success') THEN 'landed_late'
        WHEN bool_or(run_state = 'skipped') THEN 'skipped'
        ELSE 'unfinished'
    END AS cause
FROM files LEFT JOIN ingest_runs ON date_trunc('minute', logical_minute) = folder_minute
WHERE missing_lines > 0
GROUP BY file_path, folder_minute, missing_lines
