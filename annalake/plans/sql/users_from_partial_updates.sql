WITH writes AS (
    SELECT
        _id,
        log_no,
        field,
        json_type(description, '$.updatedFields') IS NOT DISTINCT FROM 'OBJECT' AS is_patch,
        list_contains(description ->> '$.removedFields[*]', field) IS TRUE AS is_removed,
        CASE
            WHEN NOT is_patch THEN document ->> field
            WHEN NOT is_removed THEN description ->> ('$.updatedFields.' || field)
        END AS text
    FROM (SELECT *, unnest(['lastname', 'email', 'phone', 'website']) AS field FROM user_changes)
    WHERE NOT is_patch OR is_removed OR json_exists(description, '$.updatedFields.' || field)
),
replayed AS (
    SELECT
        _id,
        last(text ORDER BY log_no) FILTER (field = 'lastname') AS lastname,
        last(text ORDER BY log_no) FILTER (field = 'email') AS email,
        last(text ORDER BY log_no) FILTER (field = 'phone') AS phone,
        last(text ORDER BY log_no) FILTER (field = 'website') AS website
    FROM writes
    GROUP BY _id
)
SELECT
    _id,
    patched.* EXCLUDE (_id),
    [patched.lastname, patched.email, patched.phone, patched.website]
        IS NOT DISTINCT FROM [sent.lastname, sent.email, sent.phone, sent.website] AS matches_payload
FROM live_users AS sent LEFT JOIN replayed AS patched USING (_id)
