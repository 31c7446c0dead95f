-- Whether each file is a numbered copy: its stem ends in '(digits)'.
WITH e AS (SELECT path, file_name, regexp_extract(file_name, '^\.*[^.].*(\.[^.]*)$', 1) AS ext FROM archive_files)
SELECT path, regexp_matches(left(file_name, length(file_name) - length(ext)), '\([0-9]+\)$') AS is_duplicate FROM e
