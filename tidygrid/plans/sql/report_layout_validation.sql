-- Failed layout checks per report; a missing sheet's own checks are not repeated.
WITH reports AS (SELECT DISTINCT path FROM report_sheets
                 WHERE suffix(regexp_extract(path, '[^/]*$'), '.xlsm')),
fc AS (SELECT path, max(n_cols) AS n_cols FROM report_sheets WHERE sheet = 'Forecast' GROUP BY path),
a AS (SELECT path, min("row") AS area_row FROM report_cells
      WHERE sheet = 'Forecast' AND strpos(lower(text), 'area wise demand') > 0 GROUP BY path),
y AS (SELECT path, min("row") AS yrow FROM report_cells
      WHERE sheet = 'Forecast' AND strpos(text, '(Yesterday)') > 0 GROUP BY path),
v AS (SELECT y.path, regexp_replace(trim(max(c.text)), '[ T]+[0-9]+:[0-9]{2}(:[0-9]{2})?$', '') AS text, max(c.ts) AS ts
      FROM y LEFT JOIN report_cells c
        ON c.path = y.path AND c.sheet = 'Forecast' AND c."row" = y.yrow AND c.col = 3
      GROUP BY y.path),
d AS (SELECT path, CAST(coalesce(
        CASE WHEN year(ts) >= 1 THEN CAST(ts AS DATE) END,
        CAST(try_strptime(trim(text), '%Y-%m-%d') AS DATE),
        CAST(try_strptime(trim(text), '%m/%d/%Y') AS DATE),
        CAST(try_strptime(trim(text), '%m-%d-%Y') AS DATE),
        CAST(try_strptime(trim(text), '%m.%d.%Y') AS DATE),
        CAST(try_strptime(trim(text), '%d/%m/%Y') AS DATE),
        CAST(try_strptime(trim(text), '%d-%m-%Y') AS DATE),
        CAST(try_strptime(trim(text), '%d.%m.%Y') AS DATE),
        CAST(try_strptime(trim(text), '%d-%b-%Y') AS DATE)) AS DATE) AS dt
      FROM v),
area_reasons AS (
  SELECT r.path, CASE WHEN fc.n_cols IS NULL THEN 'no_forecast'
                      WHEN a.area_row IS NULL THEN 'no_area_anchor'
                      WHEN fc.n_cols < 12 THEN 'too_few_columns'
                      WHEN y.yrow IS NOT NULL AND (d.dt IS NULL OR year(d.dt) < 1) THEN 'bad_report_date' END AS reason
  FROM reports r LEFT JOIN fc USING (path) LEFT JOIN a USING (path) LEFT JOIN y USING (path) LEFT JOIN d USING (path)),
p AS (SELECT DISTINCT path FROM report_sheets),
a2 AS (SELECT path, max(ts) IS NOT NULL AS is_date FROM report_cells
       WHERE sheet = 'YesterdayGen' AND "row" = 1 AND col = 0 GROUP BY path),
gs AS (SELECT path, max(n_rows) AS n_rows FROM report_sheets WHERE sheet = 'YesterdayGen' GROUP BY path),
s AS (SELECT p.path, fc.n_cols, a.area_row, y.yrow,
             CASE WHEN year(d.dt) >= 1 THEN d.dt END AS dt, gs.n_rows, a2.is_date
      FROM p LEFT JOIN fc USING (path) LEFT JOIN a USING (path) LEFT JOIN y USING (path)
      LEFT JOIN d USING (path) LEFT JOIN gs USING (path) LEFT JOIN a2 USING (path)),
c AS (SELECT path, unnest([
        CASE WHEN n_cols IS NULL THEN 'forecast_sheet' END,
        CASE WHEN n_cols IS NOT NULL AND n_cols < 12 THEN 'forecast_width' END,
        CASE WHEN n_cols IS NOT NULL AND area_row IS NULL THEN 'area_anchor' END,
        CASE WHEN n_cols IS NOT NULL AND (yrow IS NULL OR dt IS NULL) THEN 'yesterday_date' END,
        CASE WHEN n_rows IS NULL THEN 'generation_sheet' END,
        CASE WHEN n_rows IS NOT NULL AND n_rows < 36 THEN 'generation_rows' END,
        CASE WHEN n_rows IS NOT NULL AND NOT coalesce(is_date, false) THEN 'generation_date' END]) AS "check"
      FROM s)
SELECT path, "check" FROM c WHERE "check" IS NOT NULL
