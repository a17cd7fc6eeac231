WITH earlier AS (
    SELECT uuid, lead(source_ts) OVER (PARTITION BY _id ORDER BY log_no) AS ends_at
    FROM first_deliveries
    WHERE read_ts < TIMESTAMP '2026-02-01'
),
later AS (
    SELECT uuid, _id, source_ts, lead(source_ts) OVER (PARTITION BY _id ORDER BY log_no) AS ends_at
    FROM first_deliveries
)
SELECT
    later.uuid,
    _id,
    CASE WHEN earlier.uuid IS NULL THEN 'insert' ELSE 'update' END AS operation,
    source_ts AS valid_from,
    earlier.ends_at AS old_valid_to,
    later.ends_at AS new_valid_to
FROM later LEFT JOIN earlier ON later.uuid = earlier.uuid
WHERE earlier.uuid IS NULL OR earlier.ends_at IS DISTINCT FROM later.ends_at
