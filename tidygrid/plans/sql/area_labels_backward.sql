-- Each plant row with the area of the nearest 'area total' row below it.
WITH w AS (SELECT path FROM report_sheets WHERE sheet = 'Forecast' GROUP BY path HAVING max(n_cols) >= 5),
t AS (SELECT path, "row", max(CASE WHEN col = 0 THEN text END) AS name
      FROM report_cells WHERE sheet = 'Forecast' AND "row" >= 6 AND col BETWEEN 0 AND 4
      GROUP BY path, "row"),
r AS (SELECT t.*, CASE WHEN strpos(lower(name), 'area total') > 0
        THEN regexp_replace(regexp_replace(name, '(?i)area total', '', 'g'), '^\s+|\s+$', '', 'g') END AS lbl
      FROM t JOIN w USING (path) WHERE name IS NOT NULL)
SELECT path, "row", name, area FROM (
  SELECT path, "row", name,
         first_value(lbl IGNORE NULLS) OVER (PARTITION BY path ORDER BY "row"
           ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS area
  FROM r) WHERE strpos(lower(name), 'total') = 0
