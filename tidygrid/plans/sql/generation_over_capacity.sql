-- Generation rows of registered plants above present capacity x 24 h.
WITH reg AS (
  SELECT f[1] AS power_station, f[2] AS area, f[3] AS fuel_type,
         TRY_CAST(f[4] AS INTEGER) AS installed_capacity, TRY_CAST(f[5] AS INTEGER) AS present_capacity,
         f[6] AS producer
  FROM (SELECT list_transform(
                 regexp_extract_all(regexp_replace(line, '[\r\n]+$', ''), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                 lambda x: CASE WHEN x = '' THEN NULL
                           WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                           ELSE x END) AS f
        FROM registry_lines WHERE line_no > 1)),
g AS (WITH names AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name FROM report_sheets),
nd AS (SELECT path, CASE WHEN regexp_matches(substr(file_name, 1, 10), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                   THEN try(make_date(CAST(split_part(substr(file_name, 1, 10), '-', 1) AS INTEGER),
                                      CAST(split_part(substr(file_name, 1, 10), '-', 2) AS INTEGER),
                                      CAST(split_part(substr(file_name, 1, 10), '-', 3) AS INTEGER))) END AS name_date
       FROM names WHERE suffix(file_name, '.xls') OR suffix(file_name, '.xlsm')),
s AS (SELECT path, max(n_rows) AS n_rows, max(n_cols) AS n_cols FROM report_sheets
      WHERE sheet = 'YesterdayGen' GROUP BY path HAVING max(n_rows) >= 36),
kept AS (SELECT s.* FROM s JOIN nd USING (path)
         WHERE year(nd.name_date) >= 1 AND nd.name_date >= DATE '2019-01-01'),
cols AS (SELECT path, CAST(unnest(range(1, n_cols)) AS INTEGER) AS col FROM kept WHERE n_cols > 1),
m AS (SELECT path, col,
             max(CASE WHEN "row" = 2 THEN text END) AS power_plant_name,
             max(CASE WHEN "row" = 30 THEN num END) AS energy_produced_kwh,
             max(CASE WHEN "row" = 31 THEN num END) AS fuel_cost,
             max(CASE WHEN "row" = 32 THEN num END) AS day_peak,
             max(CASE WHEN "row" = 33 THEN num END) AS evening_peak,
             max(CASE WHEN "row" = 34 THEN num END) AS forecast_day_peak,
             max(CASE WHEN "row" = 35 THEN num END) AS forecast_evening_peak
      FROM report_cells WHERE sheet = 'YesterdayGen' AND "row" IN (2, 30, 31, 32, 33, 34, 35) AND col >= 1
      GROUP BY path, col),
d AS (SELECT path, CAST(max(ts) AS DATE) AS date FROM report_cells
      WHERE sheet = 'YesterdayGen' AND "row" = 1 AND col = 0 GROUP BY path)
SELECT cols.path, cols.col, d.date, m.power_plant_name, m.energy_produced_kwh, m.fuel_cost,
       m.day_peak, m.evening_peak, m.forecast_day_peak, m.forecast_evening_peak
FROM cols LEFT JOIN m USING (path, col) LEFT JOIN d USING (path)),
gp AS (SELECT * FROM g WHERE power_plant_name IS NOT NULL AND strpos(lower(power_plant_name), 'total') = 0),
m AS (SELECT gp.*, reg.power_station AS r_power_station, reg.fuel_type AS r_fuel_type,
             reg.present_capacity AS r_present_capacity
      FROM gp LEFT JOIN reg ON lower(regexp_replace(regexp_replace(gp.power_plant_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) = lower(regexp_replace(regexp_replace(reg.power_station, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')))
SELECT path, col, date, r_power_station AS power_station, energy_produced_kwh,
       r_present_capacity * 24000.0 AS max_kwh, energy_produced_kwh / (r_present_capacity * 24000.0) AS ratio
FROM m WHERE r_present_capacity > 0 AND energy_produced_kwh > r_present_capacity * 24000.0
