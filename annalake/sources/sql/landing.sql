-- The archived lines of event files, and the bronze rows that the accepted ones become.
archived_lines AS (
    SELECT *, try_strptime(substr(file_path, 7, 16), '%Y/%m/%d/%H/%M') AS folder_minute
    FROM cdc_lines
),
event_lines AS (
    FROM archived_lines
    WHERE regexp_full_match(file_path, 'users/\d{4}(/\d\d){4}/events-[^/]*\.jsonl') AND folder_minute IS NOT NULL
),
line_objects AS (
    SELECT
        *,
        regexp_full_match(line_text, '\s*') AS is_blank,
        CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN json(line_text) END AS body,
        '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)' AS iso_form
    FROM event_lines
),
checked_lines AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(body ->> 'read_timestamp', iso_form)
            THEN make_timestamp(epoch_us(try_cast(body ->> 'read_timestamp' AS TIMESTAMPTZ))) END AS read_ts,
        CASE WHEN regexp_full_match(body ->> 'source_timestamp', iso_form)
            THEN make_timestamp(epoch_us(try_cast(body ->> 'source_timestamp' AS TIMESTAMPTZ))) END AS source_ts,
        CASE
            WHEN body IS NULL THEN 'not_json_object'
            WHEN (body ->> 'read_timestamp') IS NOT NULL AND read_ts IS NULL THEN 'bad_read_timestamp'
            WHEN (body ->> 'source_timestamp') IS NOT NULL AND source_ts IS NULL THEN 'bad_source_timestamp'
        END AS reason
    FROM line_objects
),
landed AS (
    SELECT
        folder_minute,
        body ->> 'uuid' AS uuid,
        read_ts,
        source_ts,
        body ->> 'object' AS object,
        body ->> 'read_method' AS read_method,
        body ->> 'stream_name' AS stream_name,
        nullif(CAST(body -> 'sort_keys' AS VARCHAR), 'null') AS sort_keys,
        nullif(CAST(body -> 'source_metadata' AS VARCHAR), 'null') AS source_metadata,
        nullif(CAST(body -> 'payload' AS VARCHAR), 'null') AS payload,
        nullif(CAST(body -> 'update_description' AS VARCHAR), 'null') AS update_description,
        CAST(body AS VARCHAR) AS raw_json
    FROM checked_lines
    WHERE reason IS NULL
)
