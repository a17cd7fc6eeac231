SELECT
    surrogate_key,
    _id,
    age_group AS old_age_group,
    format('[{}-{}]', 10 * (decades + 1), 10 * (decades + 2)) AS new_age_group
FROM user_versions
WHERE floor((2027 - year(birthday)) / 10) > decades
