WITH entries AS (
    SELECT _id, 0 AS log_no, 'export' AS origin, email, address.country, false AS is_deleted, exported_at AS valid_from
    FROM users_export
    UNION ALL
    SELECT _id, log_no, 'event', email, country, is_deleted, source_ts
    FROM first_deliveries LEFT JOIN (SELECT _id, exported_at FROM users_export) USING (_id)
    WHERE exported_at IS NULL OR source_ts > exported_at
)
SELECT
    _id,
    row_number() OVER in_order AS version_no,
    origin, email, country, is_deleted, valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    valid_to IS NULL AND is_deleted IS FALSE AS is_current
FROM entries
WINDOW in_order AS (PARTITION BY _id ORDER BY log_no)
