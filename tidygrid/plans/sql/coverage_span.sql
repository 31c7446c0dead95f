-- First and last report day of each archive folder.
WITH p AS (SELECT regexp_extract(path, '^(.*/)', 1) AS folder,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 1) AS y,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 2) AS m,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 3) AS d
           FROM archive_files),
days AS (SELECT folder, try(make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), CAST(d AS INTEGER))) AS day
         FROM p WHERE y <> '' AND CAST(y AS INTEGER) >= 1)
SELECT folder, min(day) AS start_date, max(day) AS end_date FROM days WHERE day IS NOT NULL GROUP BY folder
