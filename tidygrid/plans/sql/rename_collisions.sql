-- Claimants whose standard name is already held in the folder or claimed twice.
WITH dmy AS (SELECT path, file_name,
    CASE WHEN regexp_matches(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})') AND (CASE WHEN CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 3) AS INTEGER) >= 69 THEN CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 3) AS INTEGER) + 1900 ELSE CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 3) AS INTEGER) + 2000 END) >= 1 THEN try(make_date((CASE WHEN CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 3) AS INTEGER) >= 69 THEN CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 3) AS INTEGER) + 1900 ELSE CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 3) AS INTEGER) + 2000 END), CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 2) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 1) AS INTEGER))) END AS r1,
    CASE WHEN regexp_matches(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{4})') AND CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{4})', 3) AS INTEGER) >= 1 THEN try(make_date(CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{4})', 3) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{4})', 2) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{4})', 1) AS INTEGER))) END AS r2,
    CASE WHEN regexp_matches(file_name, '([0-9]{2})([0-9]{1,2})[-._]([0-9]{4})') AND CAST(regexp_extract(file_name, '([0-9]{2})([0-9]{1,2})[-._]([0-9]{4})', 3) AS INTEGER) >= 1 THEN try(make_date(CAST(regexp_extract(file_name, '([0-9]{2})([0-9]{1,2})[-._]([0-9]{4})', 3) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})([0-9]{1,2})[-._]([0-9]{4})', 2) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})([0-9]{1,2})[-._]([0-9]{4})', 1) AS INTEGER))) END AS r3,
    CASE WHEN regexp_matches(file_name, '([0-9]{2})[-._]([0-9]{1,2})([0-9]{4})') AND CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})([0-9]{4})', 3) AS INTEGER) >= 1 THEN try(make_date(CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})([0-9]{4})', 3) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})([0-9]{4})', 2) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})([0-9]{4})', 1) AS INTEGER))) END AS r4
  FROM archive_files),
nd AS (SELECT path, file_name, coalesce(r4, r3, r2, r1) AS name_date FROM dmy),
ov AS (SELECT file_name, arg_max(target_name, entry_no) AS ov FROM name_overrides GROUP BY file_name),
f AS (SELECT nd.path, nd.file_name, nd.name_date, ov.ov, regexp_extract(nd.path, '^(.*/)', 1) AS folder,
             regexp_extract(nd.file_name, '^\.*[^.].*(\.[^.]*)$', 1) AS ext
      FROM nd LEFT JOIN ov USING (file_name)),
b AS (SELECT path, file_name, folder,
        CASE WHEN regexp_matches(file_name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\.\w+$') THEN 'keep'
             WHEN ov IS NOT NULL THEN 'override'
             WHEN regexp_matches(left(file_name, length(file_name) - length(ext)), '\([0-9]+\)$') THEN 'duplicate'
             WHEN name_date IS NOT NULL THEN 'rename'
             ELSE 'unparsed' END AS base_action, ov, name_date, ext
      FROM f),
t AS (SELECT path, file_name, folder, base_action,
        CASE WHEN base_action = 'override' THEN ov
             WHEN base_action = 'rename' THEN strftime(name_date, '%Y-%m-%d') || ext END AS target_name
      FROM b),
claims AS (SELECT * FROM t WHERE base_action IN ('override', 'rename')),
contested AS (SELECT folder, target_name FROM claims GROUP BY folder, target_name HAVING count(*) > 1
              UNION
              SELECT c.folder, c.target_name FROM claims c JOIN archive_files a
                ON regexp_extract(a.path, '^(.*/)', 1) = c.folder AND a.file_name = c.target_name)
SELECT c.path, c.target_name FROM claims c
JOIN contested k ON k.folder = c.folder AND k.target_name = c.target_name
