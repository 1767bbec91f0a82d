-- Walls where a cumulative meter reads lower than at the previous wall.
WITH clean AS (
    SELECT source_file, line_no,
           CASE WHEN building IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE building END AS building,
           CASE WHEN device IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE device END AS device,
           CASE WHEN "timestamp" IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE "timestamp" END AS "timestamp",
           CASE WHEN pointName IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE pointName END AS pointName,
           CASE WHEN value IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE value END AS value,
           CASE WHEN note IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE note END AS note
    FROM readings
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(replace(value, ',', ''), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))') THEN TRY_CAST(replace(value, ',', '') AS DOUBLE) END AS value_num,
           value IS NOT NULL AND NOT regexp_full_match(replace(value, ',', ''), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))') AS value_bad,
           CASE WHEN regexp_full_match(norm_ts,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?')
                THEN TRY_CAST(norm_ts AS TIMESTAMP) END AS wall
    FROM (SELECT *,
                 CASE WHEN regexp_full_match("timestamp", '[0-9]{8}T[0-9]{6}')
                      THEN regexp_replace("timestamp",
                           '^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})$',
                           '\1-\2-\3 \4:\5:\6')
                      ELSE "timestamp" END AS norm_ts
          FROM clean)
),
numeric_files AS (
    SELECT source_file FROM typed GROUP BY source_file HAVING NOT bool_or(value_bad)
),
means AS (
    SELECT source_file, building, device, wall, pointName,
           avg(value_num) AS mean, count(value_num) AS n
    FROM typed
    WHERE building IS NOT NULL AND device IS NOT NULL AND pointName IS NOT NULL
      AND wall IS NOT NULL AND source_file IN (SELECT source_file FROM numeric_files)
    GROUP BY source_file, building, device, wall, pointName
),
per_wall AS (
    SELECT building, device, pointName, wall, avg(mean) AS value FROM means
    WHERE mean IS NOT NULL AND pointName IN ('kWh', 'GasVolume', 'WaterVolume', 'Runtime_Hours')
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(value) OVER (PARTITION BY building, device, pointName ORDER BY wall) AS before
    FROM per_wall
)
SELECT building, device, pointName, wall, before, value AS after, before - value AS "drop"
FROM steps WHERE value < before
