-- Raw nine-row area block below each anchor, loadshed included.
WITH a AS (SELECT path, min("row") AS area_row FROM report_cells
           WHERE sheet = 'Forecast' AND strpos(lower(text), 'area wise demand') > 0 GROUP BY path),
w AS (SELECT path FROM report_sheets WHERE sheet = 'Forecast' GROUP BY path HAVING max(n_cols) >= 12),
c AS (SELECT c.path, c."row", c.col, c.text, c.num, a.area_row
      FROM report_cells c JOIN a USING (path) JOIN w USING (path)
      WHERE c.sheet = 'Forecast' AND c.col BETWEEN 9 AND 12
        AND c."row" BETWEEN a.area_row + 3 AND a.area_row + 11)
SELECT path, CAST("row" - area_row - 3 AS INTEGER) AS "offset",
       max(CASE WHEN col = 9 THEN text END) AS area,
       max(CASE WHEN col = 10 THEN num END) AS demand,
       max(CASE WHEN col = 11 THEN num END) AS supply,
       max(CASE WHEN col = 12 THEN num END) AS loadshed
FROM c GROUP BY path, "row", area_row
