-- files: regexp_full_match(file_path, '([^/]*/){6}[^/]*\.jsonl')
FROM users_cdc
UNION ALL
SELECT * EXCLUDE (folder_minute) FROM landed
