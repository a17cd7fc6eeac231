SELECT
    CAST(source_ts AS DATE) AS event_date,
    count(*) AS row_count,
    count(DISTINCT uuid) AS events,
    count(*) FILTER (object = 'users') AS user_rows,
    min(read_ts) AS first_read_ts,
    max(read_ts) AS last_read_ts,
    CAST(sum(strlen(raw_json)) AS BIGINT) AS raw_bytes
FROM users_cdc
GROUP BY event_date
