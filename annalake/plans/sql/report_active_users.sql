SELECT count(DISTINCT _id) FILTER (is_current) AS active_users FROM user_versions
