SELECT
    'users_cdc' AS dataset,
    folder_minute AS logical_minute,
    strftime(folder_minute, 'users/%Y/%m/%d/%H/%M/events-*.jsonl') AS "glob",
    count(*) FILTER (reason IS NULL) AS rows_inserted,
    count(*) FILTER (reason IS NOT NULL AND NOT is_blank) AS rows_rejected
FROM checked_lines
WHERE folder_minute >= TIMESTAMP '2026-02-05 16:20:00'
GROUP BY folder_minute
