-- Effective override per file name: the entry with the highest entry_no.
SELECT file_name, arg_max(target_name, entry_no) AS target_name FROM name_overrides GROUP BY file_name
