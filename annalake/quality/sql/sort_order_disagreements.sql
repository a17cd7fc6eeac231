WITH by_number AS (
    FROM user_changes
    QUALIFY count(*) OVER (PARTITION BY _id) = row_number() OVER (
        PARTITION BY _id ORDER BY try_cast(sort_key_1 AS BIGINT), try_cast(sort_key_2 AS BIGINT), uuid, read_ts
    )
)
SELECT
    _id,
    by_text.uuid AS text_uuid,
    by_number.uuid AS numeric_uuid,
    by_text.live AS text_live,
    by_number.live AS numeric_live,
    (by_text.is_deleted, by_text.email_domain, by_text.country)
        IS DISTINCT FROM (by_number.is_deleted, by_number.email_domain, by_number.country) AS affects_reports
FROM last_changes AS by_text JOIN by_number USING (_id)
WHERE by_text.uuid <> by_number.uuid
