SELECT file_name, line FROM stored_lines WHERE ends_with(file_name, '.csv')
