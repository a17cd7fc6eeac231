SELECT _id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(DISTINCT uuid) AS events
FROM (
    SELECT _id, uuid, time_bucket(INTERVAL 5 MINUTE, source_ts) - to_minutes(unnest([0, 5])) AS window_start FROM states
)
GROUP BY _id, window_start
HAVING count(DISTINCT uuid) >= 5
