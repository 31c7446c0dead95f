-- Report files fetched more than seven whole days after their report day.
WITH p AS (SELECT path, modified_at,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 1) AS y,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 2) AS m,
             regexp_extract(file_name, '([0-9]{4})[-._]([0-9]{2})[-._]([0-9]{2})', 3) AS d
           FROM archive_files),
r AS (SELECT path, modified_at, try(make_date(CAST(y AS INTEGER), CAST(m AS INTEGER), CAST(d AS INTEGER))) AS report_date
      FROM p WHERE y <> '' AND CAST(y AS INTEGER) >= 1)
SELECT path, report_date, CAST(floor(epoch(modified_at - CAST(report_date AS TIMESTAMP)) / 86400) AS INTEGER) AS lag_days
FROM r WHERE report_date IS NOT NULL
  AND floor(epoch(modified_at - CAST(report_date AS TIMESTAMP)) / 86400) > 7
