SELECT
    field_path,
    action,
    count(DISTINCT uuid) AS events,
    count(DISTINCT _id) AS users,
    max(source_ts) AS last_source_ts
FROM (
    SELECT uuid, _id, source_ts, 'set' AS action, unnest(json_keys(description, '$.updatedFields')) AS field_path
    FROM user_rows
    UNION ALL
    SELECT uuid, _id, source_ts, 'removed', item ->> '$'
    FROM (SELECT *, unnest(description -> '$.removedFields[*]') AS item FROM user_rows)
    WHERE json_type(item) = 'VARCHAR'
)
GROUP BY ALL
