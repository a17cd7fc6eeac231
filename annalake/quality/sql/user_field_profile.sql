WITH fields AS (
    SELECT
        unnest([
            '_id', 'firstname', 'lastname', 'email', 'phone', 'birthday', 'gender', 'website', 'image',
            'address.street', 'address.city', 'address.zipcode', 'address.country',
            'address.latitude', 'address.longitude'
        ]) AS path,
        replace(path, 'address.', '') AS field
),
cells AS (
    SELECT
        field,
        document ->> ('$.' || path) AS text,
        count(*) AS n
    FROM user_rows, fields
    WHERE live
    GROUP BY ALL
)
SELECT
    field,
    CAST(coalesce(sum(n) FILTER (text IS NULL), 0) AS BIGINT) AS null_rows,
    CAST(coalesce(sum(n) FILTER (text IS NOT NULL), 0) AS BIGINT) AS filled_rows,
    CAST(coalesce(sum(n) FILTER (text = ''), 0) AS BIGINT) AS empty_rows,
    count(text) AS distinct_values,
    CAST(min(length(text)) AS INTEGER) AS min_length,
    CAST(max(length(text)) AS INTEGER) AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_rows
FROM fields LEFT JOIN cells USING (field)
GROUP BY field
