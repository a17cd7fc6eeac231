-- Common table expressions for the SQL that states each query's result. They are written for
-- clarity, with whole-key windows and pairwise joins, and are meant for small tables only.
readable AS (
    SELECT
        *,
        CASE WHEN json_valid(payload) THEN payload END AS document,
        CASE WHEN json_valid(source_metadata) THEN source_metadata END AS metadata,
        CASE WHEN json_valid(sort_keys) THEN sort_keys END AS log_keys,
        CASE WHEN json_valid(update_description) THEN update_description END AS description
    FROM bronze
),
event_texts AS (
    SELECT
        *,
        document ->> '$._id' AS _id,
        document ->> '$.firstname' AS firstname,
        document ->> '$.lastname' AS lastname,
        document ->> '$.email' AS email,
        document ->> '$.phone' AS phone,
        document ->> '$.birthday' AS birthday_text,
        document ->> '$.gender' AS gender,
        document ->> '$.address.street' AS street,
        document ->> '$.address.city' AS city,
        document ->> '$.address.zipcode' AS zipcode,
        document ->> '$.address.country' AS country,
        document ->> '$.address.latitude' AS latitude_text,
        document ->> '$.address.longitude' AS longitude_text,
        document ->> '$.website' AS website,
        document ->> '$.image' AS image,
        metadata ->> '$.change_type' AS change_type,
        metadata ->> '$.is_deleted' AS deleted_text,
        log_keys ->> '$[0]' AS sort_key_1,
        log_keys ->> '$[1]' AS sort_key_2
    FROM readable
),
-- Every bronze row with typed fields; log_no is its place in the change log.
changes AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(birthday_text, '\d{4}-\d\d-\d\d') AND birthday_text >= '0001'
            THEN try_cast(birthday_text AS DATE) END AS birthday,
        CASE WHEN regexp_full_match(latitude_text, '[-+.\deE]+')
            THEN try_cast(latitude_text AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(longitude_text, '[-+.\deE]+')
            THEN try_cast(longitude_text AS DOUBLE) END AS longitude,
        CASE deleted_text WHEN 'true' THEN true WHEN 'false' THEN false END AS is_deleted,
        deleted_text IS NOT DISTINCT FROM 'false' AS live,
        regexp_extract(email, '@([^@]*)', 1) AS email_domain,
        CAST(floor((2026 - year(birthday)) / 10) AS INTEGER) AS decades,
        format('[{}-{}]', 10 * decades, 10 * (decades + 1)) AS age_group,
        row_number() OVER (ORDER BY sort_key_1, sort_key_2, uuid, read_ts) AS log_no,
        row_number() OVER (PARTITION BY uuid ORDER BY read_ts) AS delivery_no
    FROM event_texts
),
user_rows AS (FROM changes WHERE object = 'users'),
user_changes AS (FROM user_rows WHERE _id IS NOT NULL),
first_deliveries AS (FROM user_changes WHERE delivery_no = 1),
-- The type 2 history of every document of every collection.
versions AS (
    SELECT
        *,
        row_number() OVER same_document AS version_no,
        source_ts AS valid_from,
        lead(source_ts) OVER same_document AS ends_at,
        coalesce(strftime(ends_at, '%Y-%m-%d %H:%M:%S.%f'), '9999-12-31 00:00:00.000000') AS valid_to,
        live AND ends_at IS NULL AS is_current
    FROM changes
    WINDOW same_document AS (PARTITION BY object, _id ORDER BY log_no)
),
user_versions AS (
    SELECT *, row_number() OVER (ORDER BY _id, log_no) AS surrogate_key FROM versions WHERE object = 'users'
),
last_changes AS (FROM user_changes QUALIFY log_no = max(log_no) OVER (PARTITION BY _id)),
live_users AS (FROM last_changes WHERE live),
-- Each dated event is its user's state from its source_ts until just before state_until, if at all.
states AS (
    SELECT *, coalesce(min(source_ts) OVER later_in_log, TIMESTAMP '9999-12-31') AS state_until
    FROM user_changes
    WHERE source_ts IS NOT NULL
    WINDOW later_in_log AS (PARTITION BY _id ORDER BY log_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
