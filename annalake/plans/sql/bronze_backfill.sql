SELECT * EXCLUDE (folder_minute) FROM landed WHERE folder_minute >= TIMESTAMP '2026-02-05 16:20:00'
