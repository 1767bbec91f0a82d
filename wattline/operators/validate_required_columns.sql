-- Per listed supported file with a header: missing required columns and data presence.
WITH files AS (
    SELECT source_file, min_by(header, listed_at) AS header FROM input_files
    WHERE lower(regexp_extract(source_file, '\.([^./]*)$', 1)) IN ('csv', 'xlsx', 'xls')
    GROUP BY source_file
),
checked AS (
    SELECT source_file,
           list_filter(['building', 'device', 'timestamp', 'pointName', 'value'],
                       lambda c: NOT list_contains(header, c)) AS missing_list
    FROM files WHERE header IS NOT NULL
)
SELECT source_file,
       CASE WHEN len(missing_list) > 0 THEN array_to_string(missing_list, ', ') END AS missing,
       source_file IN (SELECT source_file FROM readings) AS has_rows,
       len(missing_list) = 0 AND source_file IN (SELECT source_file FROM readings) AS valid
FROM checked
