WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY email_domain, age_group, country) >= 5 AS is_common FROM live_users
),
levelled AS (
    SELECT
        *,
        CASE
            WHEN is_common THEN 0
            WHEN count(*) OVER (PARTITION BY is_common, age_group, country) >= 5 THEN 1
            ELSE 2
        END AS level
    FROM sized
)
SELECT
    _id,
    CASE WHEN level = 0 THEN email_domain END AS email_domain,
    CASE WHEN level <= 1 THEN age_group END AS age_group,
    CASE WHEN level <= 1 THEN country END AS country,
    level
FROM levelled
