-- Unknown names ranked by buildings, then rows, then name.
WITH clean AS (
    SELECT source_file, line_no,
           CASE WHEN building IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE building END AS building,
           CASE WHEN device IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE device END AS device,
           CASE WHEN "timestamp" IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "timestamp" END AS "timestamp",
           CASE WHEN pointName IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE pointName END AS pointName,
           CASE WHEN value IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE value END AS value,
           CASE WHEN note IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE note END AS note
    FROM readings
)
, summary AS (
    SELECT pointName, count(DISTINCT building) AS buildings,
           count(DISTINCT {'f': source_file, 'b': building, 'd': device}) AS series,
           count(*) AS rows
    FROM clean
    WHERE pointName IS NOT NULL AND pointName NOT IN (SELECT pointName FROM point_units)
    GROUP BY pointName
)
SELECT *, CAST(row_number() OVER (ORDER BY buildings DESC, rows DESC, pointName)
               AS INTEGER) AS rank
FROM summary
