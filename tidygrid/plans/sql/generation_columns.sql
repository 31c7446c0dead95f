-- Each YesterdayGen column of a sheet with at least 36 rows as one record, measures as a list.
WITH g AS (WITH s AS (SELECT path, max(n_rows) AS n_rows, max(n_cols) AS n_cols FROM report_sheets
           WHERE sheet = 'YesterdayGen' GROUP BY path HAVING max(n_rows) >= 36),
cols AS (SELECT path, CAST(unnest(range(1, n_cols)) AS INTEGER) AS col FROM s WHERE n_cols > 1),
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
FROM cols LEFT JOIN m USING (path, col) LEFT JOIN d USING (path))
SELECT path, col, power_plant_name AS name,
       [energy_produced_kwh, fuel_cost, day_peak, evening_peak, forecast_day_peak, forecast_evening_peak] AS measures
FROM g
