-- Report date of each Forecast sheet: column D of the first '(Yesterday)' row.
WITH y AS (SELECT path, min("row") AS yrow FROM report_cells
           WHERE sheet = 'Forecast' AND strpos(text, '(Yesterday)') > 0 GROUP BY path),
v AS (SELECT y.path, max(c.text) AS text, max(c.ts) AS ts
      FROM y LEFT JOIN report_cells c
        ON c.path = y.path AND c.sheet = 'Forecast' AND c."row" = y.yrow AND c.col = 3
      GROUP BY y.path),
p AS (SELECT path, regexp_replace(trim(text), '[ T]+[0-9]+:[0-9]{2}(:[0-9]{2})?$', '') AS t, ts FROM v),
d AS (SELECT path, CAST(coalesce(
        CASE WHEN year(ts) >= 1 THEN CAST(ts AS DATE) END,
        CAST(try_strptime(t, '%Y-%m-%d') AS DATE),
        CAST(try_strptime(t, '%m/%d/%Y') AS DATE),
        CAST(try_strptime(t, '%m-%d-%Y') AS DATE),
        CAST(try_strptime(t, '%m.%d.%Y') AS DATE),
        CAST(try_strptime(t, '%d/%m/%Y') AS DATE),
        CAST(try_strptime(t, '%d-%m-%Y') AS DATE),
        CAST(try_strptime(t, '%d.%m.%Y') AS DATE),
        CAST(try_strptime(t, '%d-%b-%Y') AS DATE)) AS DATE) AS report_date
      FROM p)
SELECT path, CASE WHEN year(report_date) >= 1 THEN report_date END AS report_date,
       (CASE WHEN year(report_date) >= 1 THEN report_date END) IS NOT NULL AS readable
FROM d
