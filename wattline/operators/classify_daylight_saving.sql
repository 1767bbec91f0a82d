-- Distinct parsed wall times classified in America/Los_Angeles, with the unique instant.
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
walls AS (SELECT DISTINCT wall FROM typed WHERE wall IS NOT NULL),
inst AS (
    SELECT wall, timezone('UTC', timezone('America/Los_Angeles', wall)) AS u FROM walls
),
probe AS (
    SELECT wall, u,
           timezone('America/Los_Angeles', timezone('UTC', u)) AS back,
           timezone('America/Los_Angeles', timezone('UTC', u + INTERVAL 1 HOUR)) AS later,
           timezone('America/Los_Angeles', timezone('UTC', u - INTERVAL 1 HOUR)) AS earlier
    FROM inst
)
SELECT wall,
       CASE WHEN back <> wall THEN 'gap'
            WHEN later = wall OR earlier = wall THEN 'ambiguous' ELSE 'ok' END AS status,
       CASE WHEN back = wall AND later <> wall AND earlier <> wall THEN u END AS utc
FROM probe
