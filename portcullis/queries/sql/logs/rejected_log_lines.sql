SELECT file_path, line_no, reason FROM judged_lines WHERE reason IS NOT NULL
