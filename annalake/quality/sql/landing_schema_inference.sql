WITH RECURSIVE fields AS (
    SELECT file_path, line_no, member.key AS field_path, member.value, member.type
    FROM line_objects, json_each(body) AS member
    UNION ALL
    SELECT file_path, line_no, field_path || '.' || member.key, member.value, member.type
    FROM fields, json_each(fields.value) AS member
    WHERE fields.type = 'OBJECT'
),
typed AS (
    SELECT
        *,
        CASE
            WHEN type IN ('BIGINT', 'UBIGINT') THEN 'integer'
            WHEN type = 'VARCHAR' THEN 'string'
            ELSE nullif(lower(type), 'null')
        END AS kind
    FROM fields
)
SELECT
    field_path,
    CASE
        WHEN count(kind) = 0 THEN 'null'
        WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('integer', 'double')) THEN 'double'
        ELSE 'mixed'
    END AS field_type,
    count(DISTINCT (file_path, line_no)) AS lines_present,
    count(DISTINCT (file_path, line_no)) FILTER (kind IS NULL) AS lines_null
FROM typed
GROUP BY field_path
