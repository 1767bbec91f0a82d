-- Per row with time text: the wall time and ok, offset or bad.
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
bodies AS (
    SELECT *, regexp_replace("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS body,
           regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') AS has_offset
    FROM typed WHERE "timestamp" IS NOT NULL
)
SELECT source_file, line_no, wall,
       CASE WHEN wall IS NOT NULL THEN 'ok'
            WHEN has_offset AND regexp_full_match(
                CASE WHEN regexp_full_match(body, '[0-9]{8}T[0-9]{6}')
                     THEN regexp_replace(body,
                          '^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})$',
                          '\1-\2-\3 \4:\5:\6') ELSE body END,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?')
                 AND TRY_CAST(CASE WHEN regexp_full_match(body, '[0-9]{8}T[0-9]{6}')
                     THEN regexp_replace(body,
                          '^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})$',
                          '\1-\2-\3 \4:\5:\6') ELSE body END AS TIMESTAMP) IS NOT NULL
                 THEN 'offset'
            ELSE 'bad' END AS status
FROM bodies
