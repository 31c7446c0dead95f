-- Which report introduced each plant name into the registry.
WITH w AS (SELECT path FROM report_sheets WHERE sheet = 'Forecast' GROUP BY path HAVING max(n_cols) >= 5),
t AS (SELECT path, "row", max(CASE WHEN col = 0 THEN text END) AS name
      FROM report_cells WHERE sheet = 'Forecast' AND "row" >= 6 AND col BETWEEN 0 AND 4
      GROUP BY path, "row"),
c AS (SELECT t.*, regexp_extract(path, '[^/]*$') AS file_name FROM t JOIN w USING (path)
      WHERE name IS NOT NULL AND strpos(lower(name), 'total') = 0
        AND (suffix(regexp_extract(path, '[^/]*$'), '.xls') OR suffix(regexp_extract(path, '[^/]*$'), '.xlsm'))),
f AS (SELECT name, min(file_name) AS file_name FROM c GROUP BY name)
SELECT c.file_name, c."row", c.name AS power_station FROM c JOIN f USING (name, file_name)
