"""Typed readings, the mean cells that the data steps share, and the facts that the file checks need.

A *cell* is one (source_file, building, device, wall time, pointName) of a file. Few readings share
a cell, so combining them before the shuffle would gain nothing and fill the memory. Readings are
therefore dealt out by device and month first and averaged where they arrive. Steps that group
by wide row, day, hour or device find their rows together and shuffle little or nothing more.

What the file checks ask is true of a point of a series as a whole. It is gathered in the scan,
without shuffling the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.nulls import normalize_nulls
from wattline.functions.numbers import is_number, strip_commas
from wattline.functions.timestamps import DEFAULT_ZONE, parse_wall, wall_status
from wattline.operators.calendar import with_corrected_time, with_wall_status

SERIES_KEY = ("source_file", "building", "device")
#: How cells are dealt to tasks: a month of one device stays together.
DEVICE_MONTH = ("building", "device", "month")
#: Readings that one task averages, about.
TASK_READINGS = 500_000
REQUIRED_COLUMNS = ("building", "device", "timestamp", "pointName", "value")


def typed_readings(readings: DataFrame) -> DataFrame:
    """Readings with null tokens removed, the value as a number and the time parsed.

    Adds value_num (double, null when absent or unparsable), value_bad (a present value that is
    not a number), wall (TIMESTAMP_NTZ) and ts_status ('ok', 'offset', 'bad', null for no time).
    """
    clean = normalize_nulls(readings)
    if "value" not in clean.columns:
        clean = clean.withColumn("value", F.lit(None).cast("string"))
    # Staged projections: each parsed column is computed once and reused by the next stage.
    parsed = clean.withColumns({
        "_digits": strip_commas(F.col("value")),
        "wall": parse_wall(F.col("timestamp")),
    }).withColumn("_number", F.col("_digits").try_cast("double")).withColumn(
        "_numeric", is_number(F.col("_digits"), F.col("_number")))
    return parsed.withColumns({
        "value_num": F.when(F.col("_numeric"), F.col("_number")),
        "value_bad": F.col("value").isNotNull() & ~F.col("_numeric"),
        "ts_status": F.when(F.col("wall").isNotNull(), F.lit("ok"))
        .otherwise(wall_status(F.col("timestamp"))),
    }).drop("_digits", "_number", "_numeric")


def has_series_key() -> F.Column:
    return F.col("building").isNotNull() & F.col("device").isNotNull()


def point_facts(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per series and point, null keys included, what the file checks and the unit lists need.

    Columns: rows, first_line, bad_values (present values that are no numbers) and, over readings
    with a point and a number: bad_timestamp (a time does not parse), gap (a time is in the spring
    gap), timed_values (how many have a wall time), valid_times (how many have one unique instant) and
    first_utc and last_utc (the least and greatest of these instants).
    """
    kept = F.col("pointName").isNotNull() & F.col("value_num").isNotNull()
    timed = F.when(kept & (F.col("dst") == "ok"), F.col("wall"))
    facts = with_wall_status(typed_readings(readings), "wall", zone).groupBy(*SERIES_KEY, "pointName").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("line_no").alias("first_line"),
        F.count_if("value_bad").alias("bad_values"),
        F.bool_or(kept & F.col("wall").isNull() & F.col("timestamp").isNotNull()).alias("bad_timestamp"),
        F.bool_or(kept & (F.col("dst") == "gap")).alias("gap"),
        F.count_if(kept & F.col("wall").isNotNull()).alias("timed_values"),
        F.count(timed).alias("valid_times"), F.min(timed).alias("first_utc"), F.max(timed).alias("last_utc"))
    # Wall times with one instant each are in the order of their instants, so only the outermost are converted.
    for name in ("first_utc", "last_utc"):
        facts = with_corrected_time(facts.withColumnRenamed(name, "_wall"), "_wall", zone, minutes=0).withColumnRenamed(
            "ts_utc", name).drop("_wall", "dst")
    return facts


def numeric_files(readings: DataFrame) -> DataFrame:
    """source_file of files whose every present value is a number."""
    return (typed_readings(readings).groupBy("source_file").agg(F.bool_or("value_bad").alias("bad"))
            .filter(~F.col("bad")).select("source_file"))


def dealt(rows: DataFrame, readings: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """``rows`` of ``readings`` dealt to tasks by ``by``, to more tasks the more readings there are.

    Shuffled readings take few bytes and their cells many in memory, so tasks sized by the bytes
    shuffled would have to spill.
    """
    cores = readings.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, readings.count() // TASK_READINGS), *by)


def mean_cells(readings: DataFrame, by: tuple[str, ...] = DEVICE_MONTH) -> DataFrame:
    """Cells with a series key, a point and a parsed wall time: the cell's key, its month, mean, n, vmin and vmax.

    ``mean`` is null and ``n`` 0 when no reading of the cell has a value. ``by`` names columns of
    the key by which cells are dealt to tasks; later groupings that hold them need no shuffle.
    Files are not filtered here; callers restrict to numeric or accepted files.
    """
    rows = (typed_readings(readings)
            .filter(has_series_key() & F.col("pointName").isNotNull())
            .select(*SERIES_KEY, F.trunc(F.to_date("wall"), "month").alias("month"), "wall", "pointName", "value_num"))
    # The wall time is returned as an aggregate, not as a key: Spark moves conditions on keys into the scan,
    # and those on corrected times are long. Texts that are no times are left out at the end, so that texts
    # are parsed once.
    return (dealt(rows, readings, by).groupBy(*SERIES_KEY, "month", F.col("wall").alias("_wall"), "pointName")
            .agg(F.min("wall").alias("wall"),
                 F.try_divide(F.sum("value_num"), F.count("value_num")).alias("mean"), F.count("value_num").alias("n"),
                 F.min("value_num").alias("vmin"), F.max("value_num").alias("vmax")).drop("_wall")
            .filter(F.col("wall").isNotNull()))
