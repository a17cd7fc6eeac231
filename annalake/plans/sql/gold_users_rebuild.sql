SELECT surrogate_key, _id, email_domain, age_group, country, valid_from, valid_to, is_current, is_deleted
FROM user_versions
