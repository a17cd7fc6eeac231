WITH RECURSIVE fields AS (
    SELECT uuid, read_ts, member.key AS field_path, member.value, member.type
    FROM readable, json_each(document) AS member
    WHERE object = 'users' AND json_type(document) = 'OBJECT'
    UNION ALL
    SELECT uuid, read_ts, field_path || '.' || member.key, member.value, member.type
    FROM fields, json_each(fields.value) AS member
    WHERE fields.type = 'OBJECT'
)
SELECT
    field_path,
    CASE
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type)
    END AS json_type,
    count(DISTINCT uuid) AS events,
    min(read_ts) AS first_read_ts,
    max(read_ts) AS last_read_ts,
    field_path IN (
        '_id', 'firstname', 'lastname', 'email', 'phone', 'birthday', 'gender', 'address', 'address.street',
        'address.city', 'address.zipcode', 'address.country', 'address.latitude', 'address.longitude',
        'website', 'image'
    ) AS in_silver
FROM fields
GROUP BY ALL
