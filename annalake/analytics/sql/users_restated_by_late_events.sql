WITH happened AS (FROM user_changes WHERE source_ts <= TIMESTAMP '2026-02-05 16:48:00'),
known_now AS (FROM happened QUALIFY log_no = max(log_no) OVER (PARTITION BY _id)),
known_then AS (
    FROM happened WHERE read_ts <= TIMESTAMP '2026-02-05 16:48:00' QUALIFY log_no = max(log_no) OVER (PARTITION BY _id)
)
SELECT
    _id,
    known_then.uuid AS then_uuid,
    known_now.uuid AS now_uuid,
    known_then.email AS then_email,
    known_now.email AS now_email,
    known_then.live IS TRUE AS then_live,
    known_now.live AS now_live
FROM known_now LEFT JOIN known_then USING (_id)
WHERE known_then.uuid IS DISTINCT FROM known_now.uuid
