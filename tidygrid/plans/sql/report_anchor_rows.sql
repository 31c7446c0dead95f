-- Row of the area label and of the '(Yesterday)' label per Forecast sheet.
WITH fc AS (SELECT DISTINCT path FROM report_sheets WHERE sheet = 'Forecast'),
a AS (SELECT path, min("row") AS area_row FROM report_cells
      WHERE sheet = 'Forecast' AND strpos(lower(text), 'area wise demand') > 0 GROUP BY path),
y AS (SELECT path, min("row") AS yesterday_row FROM report_cells
      WHERE sheet = 'Forecast' AND strpos(text, '(Yesterday)') > 0 GROUP BY path)
SELECT fc.path, a.area_row, y.yesterday_row
FROM fc LEFT JOIN a USING (path) LEFT JOIN y USING (path)
