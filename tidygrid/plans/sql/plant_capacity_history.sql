-- Periods in which each plant kept the same present capacity across its report dates.
WITH w AS (SELECT path FROM report_sheets WHERE sheet = 'Forecast' GROUP BY path HAVING max(n_cols) >= 5),
t AS (SELECT path, "row",
             max(CASE WHEN col = 0 THEN text END) AS name,
             max(CASE WHEN col = 1 THEN text END) AS fuel,
             max(CASE WHEN col = 2 THEN text END) AS producer,
             max(CASE WHEN col = 3 THEN num END) AS installed,
             max(CASE WHEN col = 4 THEN num END) AS present
      FROM report_cells WHERE sheet = 'Forecast' AND "row" >= 6 AND col BETWEEN 0 AND 4
      GROUP BY path, "row"),
pt AS (SELECT t.* FROM t JOIN w USING (path) WHERE name IS NOT NULL),
dates AS (SELECT path, CAST(max(ts) AS DATE) AS date FROM report_cells
          WHERE sheet = 'Forecast' AND "row" = 1 AND col = 1 GROUP BY path),
daily AS (SELECT pt.name AS power_station, dates.date, max(present) AS present, max(fuel) AS fuel_type,
                 max(producer) AS producer, max(installed) AS installed_capacity, max(present) AS present_capacity
          FROM pt JOIN dates USING (path)
          WHERE dates.date IS NOT NULL AND strpos(lower(pt.name), 'total') = 0
          GROUP BY 1, 2),
flag AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND (lag(present) OVER w IS NOT DISTINCT FROM present)
                        THEN 0 ELSE 1 END AS chg
         FROM daily WINDOW w AS (PARTITION BY power_station ORDER BY date)),
runs AS (SELECT *, sum(chg) OVER (PARTITION BY power_station ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM flag)
SELECT power_station, min(date) AS valid_from, max(date) AS valid_to, max(present) AS present_capacity
FROM runs GROUP BY power_station, run
