-- Date in cell A2 of each YesterdayGen sheet, beside the date in the file name.
WITH s AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name FROM report_sheets
           WHERE sheet = 'YesterdayGen'),
a2 AS (SELECT path, CAST(max(ts) AS DATE) AS cell_date FROM report_cells
       WHERE sheet = 'YesterdayGen' AND "row" = 1 AND col = 0 GROUP BY path)
SELECT s.path, a2.cell_date,
       CASE WHEN regexp_matches(substr(file_name, 1, 10), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
            AND CAST(split_part(substr(file_name, 1, 10), '-', 1) AS INTEGER) >= 1
            THEN try(make_date(CAST(split_part(substr(file_name, 1, 10), '-', 1) AS INTEGER),
                               CAST(split_part(substr(file_name, 1, 10), '-', 2) AS INTEGER),
                               CAST(split_part(substr(file_name, 1, 10), '-', 3) AS INTEGER))) END AS name_date
FROM s LEFT JOIN a2 USING (path)
