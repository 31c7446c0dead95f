-- Every plant as first seen (smallest file name) in the .xls/.xlsm Forecast plant tables.
WITH w AS (SELECT path FROM report_sheets WHERE sheet = 'Forecast' GROUP BY path HAVING max(n_cols) >= 5),
t AS (SELECT path, "row",
             max(CASE WHEN col = 0 THEN text END) AS name,
             max(CASE WHEN col = 1 THEN text END) AS fuel,
             max(CASE WHEN col = 2 THEN text END) AS producer,
             max(CASE WHEN col = 3 THEN num END) AS installed,
             max(CASE WHEN col = 4 THEN num END) AS present
      FROM report_cells WHERE sheet = 'Forecast' AND "row" >= 6 AND col BETWEEN 0 AND 4
      GROUP BY path, "row"),
r AS (SELECT t.*, regexp_extract(path, '[^/]*$') AS file_name,
             CASE WHEN strpos(lower(name), 'area total') > 0
               THEN regexp_replace(regexp_replace(name, '(?i)area total', '', 'g'), '^\s+|\s+$', '', 'g') END AS lbl
      FROM t JOIN w USING (path) WHERE name IS NOT NULL),
l AS (SELECT *, last_value(lbl IGNORE NULLS) OVER (PARTITION BY path ORDER BY "row"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS area FROM r
      WHERE suffix(file_name, '.xls') OR suffix(file_name, '.xlsm')),
c AS (SELECT * FROM l WHERE strpos(lower(name), 'total') = 0),
f AS (SELECT name, min(file_name) AS file_name FROM c GROUP BY name)
SELECT c.name AS power_station, c.area, c.fuel AS fuel_type, c.installed AS installed_capacity,
       c.present AS present_capacity, c.producer, c.file_name, c."row"
FROM c JOIN f USING (name, file_name)
