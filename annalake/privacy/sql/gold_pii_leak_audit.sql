SELECT DISTINCT uuid, read_ts, gold_column, personal_field, _id
FROM (
    SELECT
        *,
        unnest(['firstname', 'lastname', 'email', 'phone', 'street']) AS personal_field,
        unnest([firstname, lastname, email, phone, street]) AS personal_value
    FROM (
        SELECT *, unnest(['email_domain', 'country']) AS gold_column, unnest([email_domain, country]) AS gold_value
        FROM user_rows
    )
)
WHERE length(personal_value) >= 4 AND contains(gold_value, personal_value)
