-- Files whose leftmost year-month-day digit group is not a real date.
WITH p AS (SELECT path, file_name,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 1) AS y,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 2) AS m,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 3) AS d
           FROM archive_files)
SELECT path, file_name, 'invalid_date' AS reason FROM p
WHERE y <> '' AND (CAST(y AS INTEGER) < 1
      OR try(make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), CAST(d AS INTEGER))) IS NULL)
