SELECT
    uuid, read_ts, source_ts, object, read_method, stream_name, sort_keys, source_metadata,
    payload, update_description, raw_json
FROM (
    SELECT *, (object = 'users' AND _id IS NOT NULL AND source_ts < TIMESTAMP '2026-01-15') IS TRUE AS is_old
    FROM changes
)
QUALIFY NOT is_old OR log_no = max(log_no) OVER (PARTITION BY _id, is_old)
