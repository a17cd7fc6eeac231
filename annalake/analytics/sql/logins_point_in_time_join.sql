SELECT
    login_id, user_id, login_ts, channel,
    CASE WHEN live THEN 'live' WHEN NOT live THEN 'not_live' ELSE 'unknown' END AS user_status,
    uuid AS version_uuid,
    email_domain,
    country
FROM (SELECT DISTINCT * FROM user_logins)
LEFT JOIN states ON _id = user_id AND source_ts <= login_ts AND login_ts < state_until
