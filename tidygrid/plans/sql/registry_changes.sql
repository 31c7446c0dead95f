-- Each dated report where a plant's fuel, producer or capacities differ from its previous report.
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
p AS (SELECT *, lag(date) OVER w AS prev_date, lag(fuel_type) OVER w AS p_fuel, lag(producer) OVER w AS p_producer,
             lag(installed_capacity) OVER w AS p_installed, lag(present_capacity) OVER w AS p_present
      FROM daily WINDOW w AS (PARTITION BY power_station ORDER BY date)),
c AS (SELECT *, list_filter([
        CASE WHEN fuel_type IS DISTINCT FROM p_fuel THEN 'fuel_type' END,
        CASE WHEN producer IS DISTINCT FROM p_producer THEN 'producer' END,
        CASE WHEN installed_capacity IS DISTINCT FROM p_installed THEN 'installed_capacity' END,
        CASE WHEN present_capacity IS DISTINCT FROM p_present THEN 'present_capacity' END],
        lambda x: x IS NOT NULL) AS changed
      FROM p WHERE prev_date IS NOT NULL)
SELECT power_station, date, prev_date, changed, fuel_type, producer, installed_capacity, present_capacity
FROM c WHERE len(changed) > 0
