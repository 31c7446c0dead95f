-- Whether each numbered copy has an original in its folder with the same set of cells.
WITH f AS (SELECT path, file_name, regexp_extract(path, '^(.*/)', 1) AS folder,
                  regexp_extract(file_name, '^\.*[^.].*(\.[^.]*)$', 1) AS ext FROM archive_files),
s AS (SELECT *, left(file_name, length(file_name) - length(ext)) AS stem FROM f),
copies AS (SELECT path, folder || regexp_replace(stem, ' ?\([0-9]+\)$', '') || ext AS original_path
           FROM s WHERE regexp_matches(stem, '\([0-9]+\)$')),
cs AS (SELECT DISTINCT path, sheet, "row", col, text, num, ts FROM report_cells
       WHERE path IN (SELECT path FROM copies UNION SELECT original_path FROM copies)),
n AS (SELECT path, count(*) AS n FROM cs GROUP BY path),
both_ AS (SELECT c.path, count(*) AS n FROM copies c JOIN cs a ON a.path = c.path JOIN cs b
            ON b.path = c.original_path AND a.sheet = b.sheet AND a."row" = b."row" AND a.col = b.col
           AND a.text IS NOT DISTINCT FROM b.text AND a.num IS NOT DISTINCT FROM b.num AND a.ts IS NOT DISTINCT FROM b.ts
          GROUP BY c.path)
SELECT c.path, c.original_path, c.original_path IN (SELECT path FROM archive_files) AS has_original,
       CASE WHEN na.n IS NOT NULL AND nb.n IS NOT NULL
            THEN na.n = nb.n AND coalesce(bo.n, 0) = na.n END AS same_cells
FROM copies c LEFT JOIN n na ON na.path = c.path LEFT JOIN n nb ON nb.path = c.original_path
LEFT JOIN both_ bo ON bo.path = c.path
