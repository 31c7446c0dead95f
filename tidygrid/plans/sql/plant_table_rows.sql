-- Raw plant table of each Forecast sheet at least five columns wide: cols A-E from row 6 down.
WITH w AS (SELECT path FROM report_sheets WHERE sheet = 'Forecast' GROUP BY path HAVING max(n_cols) >= 5),
t AS (SELECT path, "row",
             max(CASE WHEN col = 0 THEN text END) AS name,
             max(CASE WHEN col = 1 THEN text END) AS fuel,
             max(CASE WHEN col = 2 THEN text END) AS producer,
             max(CASE WHEN col = 3 THEN num END) AS installed,
             max(CASE WHEN col = 4 THEN num END) AS present
      FROM report_cells WHERE sheet = 'Forecast' AND "row" >= 6 AND col BETWEEN 0 AND 4
      GROUP BY path, "row")
SELECT t.* FROM t JOIN w USING (path) WHERE name IS NOT NULL
