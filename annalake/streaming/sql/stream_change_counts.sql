SELECT
    date_trunc('minute', source_ts) AS event_minute,
    object,
    count(*) AS row_count,
    count(*) FILTER (change_type = 'INSERT') AS inserts,
    count(*) FILTER (change_type = 'UPDATE') AS updates,
    count(*) FILTER (change_type = 'DELETE') AS deletes,
    count(*) FILTER (coalesce(change_type, '') NOT IN ('INSERT', 'UPDATE', 'DELETE')) AS others
FROM event_texts
GROUP BY ALL
