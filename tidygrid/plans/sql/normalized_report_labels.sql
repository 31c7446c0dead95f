-- File names with every 'daily report' label rewritten as Daily_Report_.
SELECT path, regexp_replace(file_name,
  '(?i)daily[_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*report[-_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*',
  'Daily_Report_', 'g') AS normalized_name
FROM archive_files
