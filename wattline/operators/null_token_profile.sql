-- Per file and required column: lines, nulls, tokens, comma values and bad numbers.
WITH cols AS (
    SELECT source_file, 'building' AS "column", building AS v, false AS is_value FROM readings
    UNION ALL SELECT source_file, 'device', device, false FROM readings
    UNION ALL SELECT source_file, 'timestamp', "timestamp", false FROM readings
    UNION ALL SELECT source_file, 'pointName', pointName, false FROM readings
    UNION ALL SELECT source_file, 'value', value, true FROM readings
)
SELECT source_file, "column", count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS tokens,
       count(*) FILTER (WHERE contains(v, ',')) AS with_commas,
       count(*) FILTER (WHERE is_value AND v IS NOT NULL AND v NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
           AND NOT regexp_full_match(replace(v, ',', ''), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))'))
           AS bad_numbers
FROM cols GROUP BY source_file, "column"
