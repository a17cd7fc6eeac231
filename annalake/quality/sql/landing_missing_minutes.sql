WITH schedule AS (
    SELECT
        unnest(generate_series(TIMESTAMP '2026-02-05 16:20:00', max(folder_minute), INTERVAL 1 MINUTE)) AS folder_minute
    FROM event_lines
),
uncovered AS (
    SELECT folder_minute, epoch(folder_minute) / 60 - row_number() OVER (ORDER BY folder_minute) AS island
    FROM schedule ANTI JOIN event_lines USING (folder_minute)
)
SELECT
    min(folder_minute) AS first_minute,
    max(folder_minute) AS last_minute,
    count(*) AS minutes,
    strftime(min(folder_minute), 'users/%Y/%m/%d/%H/%M/events-*.jsonl') AS first_glob
FROM uncovered
GROUP BY island
