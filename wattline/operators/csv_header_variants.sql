-- Distinct listed headers with file counts, missing and extra columns.
WITH files AS (
    SELECT source_file, min_by(header, listed_at) AS header FROM input_files GROUP BY source_file
)
SELECT header, count(*) AS files,
       list_filter(['building', 'device', 'timestamp', 'pointName', 'value'],
                   lambda c: NOT list_contains(header, c)) AS missing,
       list_filter(header, lambda c: NOT list_contains(
           ['building', 'device', 'timestamp', 'pointName', 'value'], c)) AS extra
FROM files WHERE header IS NOT NULL GROUP BY header
