SELECT login_id, user_id, login_ts, max(source_ts) AS deleted_at
FROM user_logins
JOIN user_changes ON _id = user_id AND source_ts < login_ts AND login_ts <= source_ts + INTERVAL 24 HOUR
WHERE is_deleted
GROUP BY ALL
