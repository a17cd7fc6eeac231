SELECT * EXCLUDE (folder_minute) FROM landed
