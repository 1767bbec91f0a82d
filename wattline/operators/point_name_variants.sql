-- Normalized names with two or more exact spellings and the catalog's spelling.
WITH names AS (
    SELECT pointName, count(*) AS rows,
           lower(regexp_replace(pointName, '^\s+|\s+$', '', 'g')) AS norm
    FROM readings WHERE pointName IS NOT NULL AND pointName NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') GROUP BY pointName
)
SELECT norm, list(n.pointName ORDER BY n.pointName) AS spellings,
       sum(rows) AS rows, min(u.pointName) AS catalog_match
FROM names n LEFT JOIN point_units u ON n.pointName = u.pointName
GROUP BY norm HAVING count(*) >= 2
