-- Leftmost year-first date in each file name, null when none or not a real date.
WITH p AS (SELECT path,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 1) AS y,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 2) AS m,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 3) AS d
           FROM archive_files)
SELECT path, CASE WHEN y <> '' AND CAST(y AS INTEGER) >= 1
                  THEN try(make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), CAST(d AS INTEGER))) END AS name_date
FROM p
