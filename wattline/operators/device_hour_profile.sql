-- Mean of cell means by device, point and local hour of day, across files.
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
listed AS (
    SELECT source_file, min_by(size_bytes, listed_at) AS size_bytes,
           min_by(header, listed_at) AS header
    FROM input_files
    WHERE lower(regexp_extract(source_file, '\.([^./]*)$', 1)) IN ('csv', 'xlsx', 'xls')
    GROUP BY source_file
),
facts AS (
    SELECT source_file, count(*) AS lines, bool_or(value_bad) AS non_numeric
    FROM typed GROUP BY source_file
),
raw_cells AS (
    SELECT source_file, building, device, wall,
           CASE WHEN wall IS NULL THEN "timestamp" END AS bad_text, pointName,
           count(value_num) AS n
    FROM typed WHERE building IS NOT NULL AND device IS NOT NULL
    GROUP BY ALL
),
series_checks AS (
    SELECT source_file, building, device,
           bool_or(kept AND bad_text IS NOT NULL) AS bad_ts,
           bool_or(kept AND dst = 'gap') AS gap,
           count(*) FILTER (WHERE kept AND dst = 'ok') AS valid_times
    FROM (SELECT c.*, d.dst,
                 c.pointName IS NOT NULL AND (c.wall IS NOT NULL OR c.bad_text IS NOT NULL)
                     AND c.n > 0 AS kept
          FROM raw_cells c LEFT JOIN dst_of d USING (wall))
    GROUP BY ALL
),
per_file AS (
    SELECT source_file, bool_or(bad_ts) AS bad_ts, bool_or(gap) AS gap,
           bool_or(valid_times = 0) AS invalid_series
    FROM series_checks GROUP BY source_file
),
judged AS (
    SELECT l.source_file,
           list_filter(['building', 'device', 'timestamp', 'pointName', 'value'],
                       lambda c: NOT list_contains(coalesce(l.header, []), c)) AS missing,
           CASE WHEN coalesce(l.size_bytes, 0) = 0 OR l.header IS NULL THEN 'unreadable'
                WHEN len(list_filter(['building', 'device', 'timestamp', 'pointName', 'value'],
                         lambda c: NOT list_contains(l.header, c))) > 0 THEN 'missing_columns'
                WHEN coalesce(f.lines, 0) = 0 THEN 'empty'
                WHEN f.non_numeric THEN 'non_numeric_value'
                WHEN p.bad_ts THEN 'bad_timestamp'
                WHEN p.gap THEN 'nonexistent_time'
                WHEN p.invalid_series THEN 'no_valid_timestamp' END AS reason
    FROM listed l LEFT JOIN facts f USING (source_file) LEFT JOIN per_file p USING (source_file)
),
accepted AS (SELECT source_file FROM judged WHERE reason IS NULL),
good AS (
    SELECT m.*, d.u + INTERVAL 15 MINUTE AS ts_utc,
           timezone('America/Los_Angeles', timezone('UTC', d.u + INTERVAL 15 MINUTE)) AS local
    FROM means m JOIN dst_of d USING (wall)
    WHERE m.mean IS NOT NULL AND d.dst = 'ok'
      AND m.source_file IN (SELECT source_file FROM accepted)
)
SELECT building, device, pointName, CAST(hour(local) AS INTEGER) AS hour_of_day,
       avg(mean) AS avg, count(*) AS cells
FROM good GROUP BY ALL
