-- Archive files whose name ends in .xls or .xlsm, case-sensitively.
SELECT path, file_name FROM archive_files WHERE suffix(file_name, '.xls') OR suffix(file_name, '.xlsm')
