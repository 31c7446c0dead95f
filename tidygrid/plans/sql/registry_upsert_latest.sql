-- The published registry merged with every report's plant rows: the latest row per plant wins.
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
w AS (SELECT path FROM report_sheets WHERE sheet = 'Forecast' GROUP BY path HAVING max(n_cols) >= 5),
t AS (SELECT path, "row",
             max(CASE WHEN col = 0 THEN text END) AS name,
             max(CASE WHEN col = 1 THEN text END) AS fuel,
             max(CASE WHEN col = 2 THEN text END) AS producer,
             max(CASE WHEN col = 3 THEN num END) AS installed,
             max(CASE WHEN col = 4 THEN num END) AS present
      FROM report_cells WHERE sheet = 'Forecast' AND "row" >= 6 AND col BETWEEN 0 AND 4
      GROUP BY path, "row"),
pt AS (SELECT t.* FROM t JOIN w USING (path) WHERE name IS NOT NULL),
lb AS (SELECT *, regexp_extract(path, '[^/]*$') AS file_name,
              last_value(CASE WHEN strpos(lower(name), 'area total') > 0
                THEN regexp_replace(regexp_replace(name, '(?i)area total', '', 'g'), '^\s+|\s+$', '', 'g') END
                IGNORE NULLS) OVER (PARTITION BY path ORDER BY "row" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS area
       FROM pt),
lr AS (SELECT * FROM lb WHERE strpos(lower(name), 'total') = 0),
latest AS (SELECT name, arg_max(row(area, fuel, installed, present, producer, file_name),
                                row(file_name, "row")) AS v FROM lr GROUP BY name)
SELECT coalesce(reg.power_station, latest.name) AS power_station,
       CASE WHEN latest.name IS NOT NULL THEN latest.v[1] ELSE reg.area END AS area,
       CASE WHEN latest.name IS NOT NULL THEN latest.v[2] ELSE reg.fuel_type END AS fuel_type,
       CASE WHEN latest.name IS NOT NULL THEN latest.v[3] ELSE CAST(reg.installed_capacity AS DOUBLE) END AS installed_capacity,
       CASE WHEN latest.name IS NOT NULL THEN latest.v[4] ELSE CAST(reg.present_capacity AS DOUBLE) END AS present_capacity,
       CASE WHEN latest.name IS NOT NULL THEN latest.v[5] ELSE reg.producer END AS producer,
       CASE WHEN latest.name IS NOT NULL THEN latest.v[6] ELSE 'published' END AS source
FROM reg FULL OUTER JOIN latest ON reg.power_station = latest.name
