WITH applied AS (
    SELECT last_changes.*, exported_at
    FROM last_changes LEFT JOIN users_export USING (_id)
    WHERE exported_at IS NULL OR source_ts > exported_at
)
SELECT
    _id, firstname, lastname, email, phone, birthday, gender, address.city, address.country, website, image,
    'export' AS origin, exported_at AS changed_at
FROM users_export ANTI JOIN applied USING (_id)
UNION ALL
SELECT
    _id, firstname, lastname, email, phone, birthday_text, gender, city, country, website, image,
    CASE WHEN exported_at IS NULL THEN 'inserted' ELSE 'updated' END, source_ts
FROM applied
WHERE live
