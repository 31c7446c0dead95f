-- Entries of folder /data/reports/zone00a/daily/, without recursion.
SELECT path, file_name, length FROM archive_files
WHERE starts_with(path, '/data/reports/zone00a/daily/')
  AND strpos(substr(path, length('/data/reports/zone00a/daily/') + 1), '/') = 0
