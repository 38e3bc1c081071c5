SELECT file_name, line_no, line FROM stored_lines WHERE split_part(line, ',', 1) != 'timestamp'
