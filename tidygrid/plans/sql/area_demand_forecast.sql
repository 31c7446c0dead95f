-- One-step-ahead demand forecast per area, with the observed demand of the target day.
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
out AS (SELECT fc.*, a.demand AS actual_mw FROM fc LEFT JOIN daily a ON a.area = fc.area AND a.date = fc.forecast_date)
SELECT area, CAST(forecast_date AS DATE) AS forecast_date, forecast_mw, history_days, actual_mw FROM out
