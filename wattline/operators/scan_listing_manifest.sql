-- One row per listed path with format, size, header, taken and first listing time.
SELECT source_file, lower(regexp_extract(source_file, '\.([^./]*)$', 1)) AS format,
       min_by(size_bytes, listed_at) AS size_bytes,
       min_by(header, listed_at) AS header,
       lower(regexp_extract(source_file, '\.([^./]*)$', 1)) IN ('csv', 'xlsx', 'xls')
           AND regexp_full_match(source_file, 'drop/p[0-9]+/[^/]+') AS taken,
       min(listed_at) AS first_listed_at
FROM input_files GROUP BY source_file
