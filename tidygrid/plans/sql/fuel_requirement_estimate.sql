-- Energy and fuel cost per fuel type needed to meet the forecast demand of each day.
WITH ar AS (WITH reports AS (SELECT DISTINCT path FROM report_sheets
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
kept AS (SELECT r.path, a.area_row, CASE WHEN year(d.dt) >= 1 THEN d.dt END AS date
         FROM reports r JOIN fc USING (path) JOIN a USING (path)
         LEFT JOIN y USING (path) LEFT JOIN d USING (path)
         WHERE fc.n_cols >= 12 AND NOT (y.yrow IS NOT NULL AND (d.dt IS NULL OR year(d.dt) < 1))),
b AS (SELECT c.path, c."row", kept.date,
             max(CASE WHEN c.col = 9 THEN c.text END) AS area,
             max(CASE WHEN c.col = 10 THEN c.num END) AS demand,
             max(CASE WHEN c.col = 11 THEN c.num END) AS supply
      FROM report_cells c JOIN kept USING (path)
      WHERE c.sheet = 'Forecast' AND c.col BETWEEN 9 AND 11
        AND c."row" BETWEEN kept.area_row + 3 AND kept.area_row + 11
      GROUP BY c.path, c."row", kept.date)
SELECT path, area, demand, supply, date FROM b
WHERE area IS NOT NULL OR demand IS NOT NULL OR supply IS NOT NULL),
daily AS (SELECT lower(regexp_replace(regexp_replace(ar.area, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS area, date, avg(demand) AS demand
          FROM ar WHERE date IS NOT NULL GROUP BY 1, 2 HAVING avg(demand) IS NOT NULL),
b AS (SELECT d.area, d.date, avg(d.demand) OVER w AS trail, count(*) OVER w AS history_days
      FROM daily d WINDOW w AS (PARTITION BY area ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)),
s AS (SELECT b.*, d6.demand AS seasonal FROM b LEFT JOIN daily d6
        ON d6.area IS NOT DISTINCT FROM b.area AND d6.date = b.date - 6),
fc AS (SELECT s.area, s.date + 1 AS forecast_date,
              CASE WHEN seasonal IS NOT NULL THEN 0.5 * trail + 0.5 * seasonal ELSE trail END AS forecast_mw,
              CAST(history_days AS INTEGER) AS history_days
       FROM s),
out AS (SELECT fc.*, a.demand AS actual_mw FROM fc LEFT JOIN daily a ON a.area = fc.area AND a.date = fc.forecast_date),
reg AS (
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
      FROM gp LEFT JOIN reg ON lower(regexp_replace(regexp_replace(gp.power_plant_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) = lower(regexp_replace(regexp_replace(reg.power_station, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))),
need AS (SELECT CAST(forecast_date AS DATE) AS forecast_date, sum(forecast_mw) * 24 * 1000 AS demand_kwh
         FROM out GROUP BY 1),
fd AS (SELECT date, CASE WHEN r_power_station IS NULL THEN 'unregistered' ELSE r_fuel_type END AS fuel_type,
              sum(energy_produced_kwh) AS e, sum(fuel_cost) AS c
       FROM m WHERE date IS NOT NULL GROUP BY 1, 2),
wk AS (SELECT fuel_type, date + CAST(k AS INTEGER) AS target, sum(e) AS we, sum(c) AS wc
       FROM fd, range(1, 8) AS days(k) GROUP BY 1, 2),
tot AS (SELECT target, sum(we) AS te FROM wk GROUP BY target),
mix AS (SELECT wk.fuel_type, wk.target,
               CASE WHEN te <> 0 THEN we / te END AS share,
               CASE WHEN we > 0 THEN wc / we END AS cost_per_kwh
        FROM wk JOIN tot USING (target))
SELECT need.forecast_date, mix.fuel_type, need.demand_kwh * mix.share AS energy_kwh,
       need.demand_kwh * mix.share * mix.cost_per_kwh AS fuel_cost_estimate
FROM need JOIN mix ON mix.target = need.forecast_date
