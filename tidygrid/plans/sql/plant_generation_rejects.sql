-- Reports skipped by the generation job, with stage and reason.
WITH gnames AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name FROM report_sheets),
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
SELECT 'plant_generation' AS job, path, CASE reason WHEN 'bad_name_date' THEN 'name' WHEN 'no_forecast' THEN 'sheet'
                     WHEN 'no_generation_sheet' THEN 'sheet' WHEN 'bad_report_date' THEN 'date'
                     ELSE 'layout' END AS stage, reason
FROM gen_reasons WHERE reason IS NOT NULL
