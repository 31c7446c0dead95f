-- Standard name each parsable file would get: the day-first date plus its last extension.
WITH dmy AS (SELECT path, file_name,
    CASE WHEN regexp_matches(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})') AND (CASE WHEN CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 3) AS INTEGER) >= 69 THEN CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 3) AS INTEGER) + 1900 ELSE CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 3) AS INTEGER) + 2000 END) >= 1 THEN try(make_date((CASE WHEN CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 3) AS INTEGER) >= 69 THEN CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 3) AS INTEGER) + 1900 ELSE CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 3) AS INTEGER) + 2000 END), CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 2) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{2})', 1) AS INTEGER))) END AS r1,
    CASE WHEN regexp_matches(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{4})') AND CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{4})', 3) AS INTEGER) >= 1 THEN try(make_date(CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{4})', 3) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{4})', 2) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})[-._]([0-9]{4})', 1) AS INTEGER))) END AS r2,
    CASE WHEN regexp_matches(file_name, '([0-9]{2})([0-9]{1,2})[-._]([0-9]{4})') AND CAST(regexp_extract(file_name, '([0-9]{2})([0-9]{1,2})[-._]([0-9]{4})', 3) AS INTEGER) >= 1 THEN try(make_date(CAST(regexp_extract(file_name, '([0-9]{2})([0-9]{1,2})[-._]([0-9]{4})', 3) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})([0-9]{1,2})[-._]([0-9]{4})', 2) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})([0-9]{1,2})[-._]([0-9]{4})', 1) AS INTEGER))) END AS r3,
    CASE WHEN regexp_matches(file_name, '([0-9]{2})[-._]([0-9]{1,2})([0-9]{4})') AND CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})([0-9]{4})', 3) AS INTEGER) >= 1 THEN try(make_date(CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})([0-9]{4})', 3) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})([0-9]{4})', 2) AS INTEGER), CAST(regexp_extract(file_name, '([0-9]{2})[-._]([0-9]{1,2})([0-9]{4})', 1) AS INTEGER))) END AS r4
  FROM archive_files),
nd AS (SELECT path, file_name, coalesce(r4, r3, r2, r1) AS name_date FROM dmy)
SELECT path, strftime(name_date, '%Y-%m-%d') || regexp_extract(file_name, '^\.*[^.].*(\.[^.]*)$', 1) AS target_name
FROM nd WHERE name_date IS NOT NULL AND NOT regexp_matches(file_name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}\.\w+$')
