FROM users_cdc
UNION ALL
SELECT * EXCLUDE (folder_minute) FROM landed WHERE folder_minute = TIMESTAMP '2026-02-05 18:17:00'
