FROM users_cdc
UNION ALL
SELECT * EXCLUDE (folder_minute)
FROM landed ANTI JOIN users_cdc USING (uuid)
WHERE uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY read_ts, raw_json) = 1
