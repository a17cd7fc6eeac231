SELECT DISTINCT uuid, read_ts, rule, _id
FROM (
    SELECT
        *,
        unnest([
            CASE WHEN _id IS NULL OR _id = '' THEN 'missing_id' END,
            CASE WHEN source_ts IS NULL THEN 'missing_source_ts' END,
            CASE WHEN (
                json_array_length(log_keys) = 2
                AND json_type(log_keys, '$[0]') LIKE '%BIGINT'
                AND json_type(log_keys, '$[1]') LIKE '%BIGINT'
            ) IS NOT TRUE THEN 'bad_sort_keys' END,
            CASE WHEN is_deleted IS NULL THEN 'bad_deleted_flag' END,
            CASE WHEN birthday_text IS NOT NULL AND birthday IS NULL THEN 'bad_birthday' END,
            CASE WHEN latitude_text IS NOT NULL AND (abs(latitude) <= 90) IS NOT TRUE THEN 'bad_latitude' END,
            CASE WHEN longitude_text IS NOT NULL AND (abs(longitude) <= 180) IS NOT TRUE THEN 'bad_longitude' END,
            CASE WHEN email LIKE '% %' OR email LIKE '%@%@%' OR email NOT LIKE '_%@_%' THEN 'bad_email' END
        ]) AS rule
    FROM user_rows
)
WHERE rule IS NOT NULL
