SELECT file_path, line_no, reason, line_text FROM checked_lines WHERE reason IS NOT NULL AND NOT is_blank
