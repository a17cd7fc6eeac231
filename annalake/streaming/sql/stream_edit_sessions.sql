WITH gaps AS (
    SELECT *, source_ts > lag(source_ts) OVER (PARTITION BY _id ORDER BY source_ts) + INTERVAL 30 MINUTE AS after_pause
    FROM states
)
SELECT
    _id,
    min(source_ts) AS session_start,
    max(source_ts) AS session_end,
    count(DISTINCT uuid) AS events,
    bool_or(is_deleted IS TRUE) AS has_delete
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY _id ORDER BY source_ts) AS pauses FROM gaps)
GROUP BY _id, pauses
