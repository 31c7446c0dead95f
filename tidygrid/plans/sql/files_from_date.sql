-- Files whose first ten name characters are a date on or after 2019-01-01.
WITH p AS (SELECT path, file_name, substr(file_name, 1, 10) AS h FROM archive_files),
d AS (SELECT path, file_name,
        CASE WHEN regexp_matches(h, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') AND CAST(split_part(h, '-', 1) AS INTEGER) >= 1
             THEN try(make_date(CAST(split_part(h, '-', 1) AS INTEGER), CAST(split_part(h, '-', 2) AS INTEGER),
                                CAST(split_part(h, '-', 3) AS INTEGER))) END AS name_date
      FROM p)
SELECT path, file_name, name_date FROM d WHERE name_date >= DATE '2019-01-01'
