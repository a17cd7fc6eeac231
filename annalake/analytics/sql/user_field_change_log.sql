WITH pairs AS (
    SELECT
        uuid, _id, source_ts,
        [firstname, lastname, email, phone, birthday_text, gender, website, image, street, city, zipcode, country]
            AS texts,
        lag(texts) OVER (PARTITION BY _id ORDER BY log_no) AS previous_texts
    FROM first_deliveries
    WHERE live
)
FROM (
    SELECT
        uuid,
        unnest([
            'firstname', 'lastname', 'email', 'phone', 'birthday', 'gender', 'website', 'image',
            'street', 'city', 'zipcode', 'country'
        ]) AS field,
        _id,
        source_ts AS changed_at,
        unnest(previous_texts) AS old_value,
        unnest(texts) AS new_value
    FROM pairs
    WHERE previous_texts IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
