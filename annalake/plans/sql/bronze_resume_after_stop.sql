FROM users_cdc
UNION ALL
SELECT * EXCLUDE (folder_minute)
FROM landed
WHERE folder_minute >= TIMESTAMP '2026-02-05 16:20:00'
    AND folder_minute NOT IN (SELECT date_trunc('minute', logical_minute) FROM ingest_runs WHERE run_state = 'success')
