-- Every report skipped by the area and generation jobs, earliest failing stage per job.
WITH reports AS (SELECT DISTINCT path FROM report_sheets
                 WHERE suffix(regexp_extract(path, '[^/]*$'), '.xlsm')),
fc AS (SELECT path, max(n_cols) AS n_cols FROM report_sheets WHERE sheet = 'Forecast' GROUP BY path),
a AS (SELECT path, min("row") AS area_row FROM report_cells
      WHERE sheet = 'Forecast' AND strpos(lower(text), 'area wise demand') > 0 GROUP BY path),
y AS (SELECT path, min("row") AS yrow FROM report_cells
      WHERE sheet = 'Forecast' AND strpos(lower(text), '(yesterday)') > 0 GROUP BY path),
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
gnames AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name FROM report_sheets),
gnd AS (SELECT path, CASE WHEN regexp_matches(substr(file_name, 1, 10), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                           AND CAST(split_part(substr(file_name, 1, 10), '-', 1) AS INTEGER) >= 1
                   THEN try(make_date(CAST(split_part(substr(file_name, 1, 10), '-', 1) AS INTEGER),
                                      CAST(split_part(substr(file_name, 1, 10), '-', 2) AS INTEGER),
                                      CAST(split_part(substr(file_name, 1, 10), '-', 3) AS INTEGER))) END AS name_date
        FROM gnames WHERE suffix(file_name, '.xls') OR suffix(file_name, '.xlsm')),
gs AS (SELECT path, max(n_rows) AS n_rows FROM report_sheets WHERE sheet = 'YesterdayGen' GROUP BY path),
gen_reasons AS (
  SELECT gnd.path, CASE WHEN gnd.name_date IS NULL THEN 'bad_name_date'
                        WHEN gs.n_rows IS NULL THEN 'no_generation_sheet'
                        WHEN gs.n_rows < 36 THEN 'too_few_rows' END AS reason
  FROM gnd LEFT JOIN gs USING (path)
  WHERE gnd.name_date IS NULL OR gnd.name_date >= DATE '2019-01-01')
SELECT 'area_demand_supply' AS job, path, CASE reason WHEN 'bad_name_date' THEN 'name' WHEN 'no_forecast' THEN 'sheet'
                     WHEN 'no_generation_sheet' THEN 'sheet' WHEN 'bad_report_date' THEN 'date'
                     ELSE 'layout' END AS stage, reason FROM area_reasons WHERE reason IS NOT NULL
UNION ALL
SELECT 'plant_generation' AS job, path, CASE reason WHEN 'bad_name_date' THEN 'name' WHEN 'no_forecast' THEN 'sheet'
                     WHEN 'no_generation_sheet' THEN 'sheet' WHEN 'bad_report_date' THEN 'date'
                     ELSE 'layout' END AS stage, reason FROM gen_reasons WHERE reason IS NOT NULL
