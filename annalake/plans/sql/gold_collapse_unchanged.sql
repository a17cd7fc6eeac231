WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY _id ORDER BY log_no)
            - row_number() OVER (PARTITION BY _id, email_domain, age_group, country, is_deleted ORDER BY log_no)
            AS island
    FROM user_changes
),
runs AS (
    SELECT
        _id, email_domain, age_group, country, is_deleted, live, island,
        count(*) AS events, min(log_no) AS first_no, first(source_ts ORDER BY log_no) AS valid_from
    FROM islands
    GROUP BY ALL
)
SELECT
    _id,
    row_number() OVER in_order AS version_no,
    email_domain, age_group, country, is_deleted, events, valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    live AND lead(first_no) OVER in_order IS NULL AS is_current
FROM runs
WINDOW in_order AS (PARTITION BY _id ORDER BY first_no)
