-- Calendar days strictly between each folder's first and last day with no dated file.
WITH p AS (SELECT regexp_extract(path, '^(.*/)', 1) AS folder,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 1) AS y,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 2) AS m,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 3) AS d
           FROM archive_files),
days AS (SELECT DISTINCT folder, try(make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), CAST(d AS INTEGER))) AS day
         FROM p WHERE y <> '' AND CAST(y AS INTEGER) >= 1),
span AS (SELECT folder, min(day) AS s, max(day) AS e FROM days WHERE day IS NOT NULL GROUP BY folder),
cal AS (SELECT folder, CAST(unnest(generate_series(s + 1, e - 1, INTERVAL 1 DAY)) AS DATE) AS missing_date
        FROM span WHERE e - s > 1)
SELECT folder, missing_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM days WHERE days.folder = cal.folder AND days.day = cal.missing_date)
