-- Corrected time of each wide row of gap-free files, as UTC and as local text.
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
dst_of AS (
    SELECT wall, u,
           CASE WHEN timezone('America/Los_Angeles', timezone('UTC', u)) <> wall THEN 'gap'
                WHEN timezone('America/Los_Angeles', timezone('UTC', u + INTERVAL 1 HOUR)) = wall
                  OR timezone('America/Los_Angeles', timezone('UTC', u - INTERVAL 1 HOUR)) = wall THEN 'ambiguous'
                ELSE 'ok' END AS dst
    FROM (SELECT DISTINCT wall, timezone('UTC', timezone('America/Los_Angeles', wall)) AS u
          FROM typed WHERE wall IS NOT NULL)
),
wide AS (
    SELECT DISTINCT m.source_file, m.building, m.device, m.wall, d.dst,
           CASE WHEN d.dst = 'ok' THEN d.u + INTERVAL 15 MINUTE END AS ts_utc
    FROM means m JOIN dst_of d USING (wall) WHERE m.mean IS NOT NULL
),
gap_free AS (
    SELECT * FROM wide WHERE source_file NOT IN (SELECT source_file FROM wide WHERE dst = 'gap')
),
localized AS (
    SELECT *, timezone('America/Los_Angeles', timezone('UTC', ts_utc)) AS local FROM gap_free
),
offsets AS (
    SELECT *, CAST((epoch_us(local) - epoch_us(ts_utc)) // 60000000 AS BIGINT) AS off_min
    FROM localized
)
SELECT source_file, building, device, wall, ts_utc,
       CASE WHEN ts_utc IS NOT NULL THEN strftime(local, '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(local) % 1000000 > 0
                   THEN '.' || lpad(CAST(microsecond(local) % 1000000 AS VARCHAR), 6, '0')
                   ELSE '' END
           || CASE WHEN off_min < 0 THEN '-' ELSE '+' END
           || lpad(CAST(abs(off_min) // 60 AS VARCHAR), 2, '0') || ':'
           || lpad(CAST(abs(off_min) % 60 AS VARCHAR), 2, '0') END AS ts_local
FROM offsets
