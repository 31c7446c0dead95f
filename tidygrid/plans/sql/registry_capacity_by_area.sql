-- Plant count and total installed and present capacity per area of the published registry.
WITH reg AS (
  SELECT f[1] AS power_station, f[2] AS area, f[3] AS fuel_type,
         TRY_CAST(f[4] AS INTEGER) AS installed_capacity, TRY_CAST(f[5] AS INTEGER) AS present_capacity,
         f[6] AS producer
  FROM (SELECT list_transform(
                 regexp_extract_all(regexp_replace(line, '[\r\n]+$', ''), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                 lambda x: CASE WHEN x = '' THEN NULL
                           WHEN starts_with(x, '"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                           ELSE x END) AS f
        FROM registry_lines WHERE line_no > 1))
SELECT area, count(*) AS plants, CAST(coalesce(sum(installed_capacity), 0) AS BIGINT) AS installed_mw,
       CAST(coalesce(sum(present_capacity), 0) AS BIGINT) AS present_mw
FROM reg GROUP BY area
