"""Fleet analytics on the cleaned cells: demand, daily and hourly profiles, meter consumption,
outliers, rollups, sketches, samples, robust statistics and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.joins import checked_broadcast
from wattline.functions.nulls import normalize_nulls
from wattline.functions.timestamps import DEFAULT_SHIFT_MINUTES, DEFAULT_ZONE
from wattline.operators.calendar import with_corrected_time
from wattline.operators.cells import SERIES_KEY
from wattline.operators.reshape import numeric_mean_cells, present_cells, split_series
from wattline.plans.storage import reliable_checkpoint

POINT_KEY = (*SERIES_KEY, "pointName")
DEVICE_POINT = ("building", "device", "pointName")
CUMULATIVE_POINTS = ("kWh", "GasVolume", "WaterVolume")
RESET_POINTS = ("kWh", "GasVolume", "WaterVolume", "Runtime_Hours")


def local_shifted(cells: DataFrame, zone: str = DEFAULT_ZONE,
                  minutes: int = DEFAULT_SHIFT_MINUTES) -> DataFrame:
    """Present cells with ``local``, the corrected time in ``zone``; ambiguous walls dropped."""
    timed = with_corrected_time(present_cells(cells), "wall", zone, minutes, local=True)
    return timed.filter(F.col("ts_utc").isNotNull()).drop("ts_local")


def hourly_building_demand(cells: DataFrame, zone: str = DEFAULT_ZONE,
                           minutes: int = DEFAULT_SHIFT_MINUTES) -> DataFrame:
    """Per building and local hour: the sum over devices of each device's mean kW."""
    kw = local_shifted(cells.filter(F.col("pointName") == "kW"), zone, minutes)
    per_device = (kw.withColumn("hour", F.date_trunc("HOUR", F.col("local")))
                  .groupBy("building", "device", "hour").agg(F.avg("mean").alias("kw")))
    return per_device.groupBy("building", "hour").agg(
        F.sum("kw").alias("kw"), F.count(F.lit(1)).alias("devices"))


def daily_point_stats(cells: DataFrame, zone: str = DEFAULT_ZONE,
                      minutes: int = DEFAULT_SHIFT_MINUTES) -> DataFrame:
    """Per series, point and local day: min, mean and max of cell means and their count."""
    daily = local_shifted(cells, zone, minutes).withColumn("day", F.to_date("local"))
    return daily.groupBy(*POINT_KEY, "day").agg(
        F.min("mean").alias("min"), F.avg("mean").alias("avg"), F.max("mean").alias("max"),
        F.count(F.lit(1)).alias("cells"))


def device_hour_profile(cells: DataFrame, zone: str = DEFAULT_ZONE,
                        minutes: int = DEFAULT_SHIFT_MINUTES) -> DataFrame:
    """Per device, point and local hour of day: mean of cell means across all files."""
    hourly = local_shifted(cells, zone, minutes).withColumn("hour_of_day", F.hour("local"))
    return hourly.groupBy("building", "device", "pointName", "hour_of_day").agg(
        F.avg("mean").alias("avg"), F.count(F.lit(1)).alias("cells"))


def meter_series(cells: DataFrame, points: tuple[str, ...]) -> DataFrame:
    """Per (building, device, point) and distinct wall across files: the mean of cell means,
    with the previous wall's value.

    The window holds one row per wall of one meter point, bounded by the time span covered.
    """
    meters = present_cells(cells).filter(F.col("pointName").isin(*points))
    per_wall = meters.groupBy("building", "device", "pointName", "wall").agg(
        F.avg("mean").alias("value"))
    order = Window.partitionBy("building", "device", "pointName").orderBy("wall")
    return per_wall.withColumn("before", F.lag("value").over(order))


def monthly_meter_consumption(cells: DataFrame) -> DataFrame:
    """Per meter point and month: the sum of positive increases between consecutive walls."""
    increases = (meter_series(cells, CUMULATIVE_POINTS)
                 .filter(F.col("before").isNotNull())
                 .withColumn("increase", F.greatest(F.col("value") - F.col("before"), F.lit(0.0))))
    return (increases.withColumn("month", F.trunc(F.to_date("wall"), "month"))
            .groupBy("building", "device", "pointName", "month")
            .agg(F.sum("increase").alias("consumption")))


def cumulative_meter_resets(cells: DataFrame) -> DataFrame:
    """Walls where a cumulative meter reads lower than at the previous wall."""
    series = meter_series(cells, RESET_POINTS)
    return (series.filter(F.col("value") < F.col("before"))
            .select("building", "device", "pointName", "wall", "before",
                    F.col("value").alias("after"),
                    (F.col("before") - F.col("value")).alias("drop")))


def top_series_by_readings(readings: DataFrame, k: int = 20) -> DataFrame:
    """The k series with the most rows; ties broken by key. A distributed top-k, then ranks."""
    order = [F.desc("rows"), *[F.asc(c) for c in SERIES_KEY]]
    top = split_series(readings).orderBy(*order).limit(k)
    return top.select(*SERIES_KEY, "rows",
                      F.row_number().over(Window.orderBy(*order)).alias("rank"))


def point_moments(cells: DataFrame) -> DataFrame:
    """Per point: mean and population standard deviation of present cell means."""
    return present_cells(cells).groupBy("pointName").agg(
        F.avg("mean").alias("mu"), F.stddev_pop("mean").alias("sigma"))


def value_outliers_zscore(cells: DataFrame, limit: float = 4.0) -> DataFrame:
    """Cells whose standard score against their point's fleet-wide mean exceeds ``limit``."""
    stats = checked_broadcast(point_moments(cells))
    scored = present_cells(cells).join(stats, "pointName").withColumn(
        "z", (F.col("mean") - F.col("mu")) / F.col("sigma"))
    return (scored.filter((F.col("sigma") > 0) & (F.abs(F.col("z")) > limit))
            .select(*SERIES_KEY, "wall", "pointName", "mean", "z"))


def readings_rollup(readings: DataFrame) -> DataFrame:
    """Row counts rolled up by building, device and point, with subtotals and a grand total."""
    clean = normalize_nulls(readings.select("building", "device", "pointName", "value"))
    keyed = clean.filter(F.col("building").isNotNull() & F.col("device").isNotNull()
                         & F.col("pointName").isNotNull())
    rolled = keyed.rollup("building", "device", "pointName").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("nonnull_values"),
        (3 - F.grouping("building") - F.grouping("device") - F.grouping("pointName"))
        .cast("int").alias("level"))
    return rolled.select("building", "device", "pointName", "level", "rows", "nonnull_values")


def approx_point_quantiles(cells: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per point: exact cell count and approximate 5th, 50th and 95th percentiles."""
    q = F.percentile_approx("mean", [0.05, 0.5, 0.95], accuracy)
    return (present_cells(cells).groupBy("pointName")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("pointName", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95")))


def approx_distinct_devices(readings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per building: HLL estimates of distinct devices and of distinct (file, device) series.

    The HLL sketches count small sets exactly (they keep individual hashes below their
    capacity) and stay within about 1% relative error above it.
    """
    clean = normalize_nulls(readings.select("source_file", "building", "device"))
    keyed = clean.filter(F.col("building").isNotNull() & F.col("device").isNotNull())
    series_key = F.concat_ws("\u0000", "source_file", "device")
    return keyed.groupBy("building").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device", lg_k)).alias("devices"),
        F.hll_sketch_estimate(F.hll_sketch_agg(series_key, lg_k)).alias("series"),
        F.count(F.lit(1)).alias("rows"))


def approx_heavy_buildings(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Buildings holding at least ``share`` of all rows with a building.

    Counting per building combines map-side to one row per building per partition, so exact
    counts cost no more than a sketch and carry no error.
    """
    clean = normalize_nulls(readings.select("building")).filter(F.col("building").isNotNull())
    counts = clean.groupBy("building").agg(F.count(F.lit(1)).alias("est_rows"))
    # The total is a scalar subquery: one distributed sum, not a window over a single partition.
    total = counts.select(F.sum("est_rows")).scalar()
    shares = counts.withColumn("share", F.col("est_rows") / total)
    return shares.filter(F.col("share") >= share).select("building", "est_rows", "share")


def sample_series_for_review(readings: DataFrame, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """Series kept independently with probability ``fraction``, decided by seed and key only."""
    h = F.xxhash64(F.lit(seed), *SERIES_KEY)
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return split_series(readings).filter(u < fraction)


def sigma_clip_outliers(cells: DataFrame, limit: float = 3.0, max_rounds: int = 50) -> DataFrame:
    """Per point, repeatedly drop cell means beyond ``limit`` standard deviations.

    The values are stored once. The state between rounds is a stored table per point: the moments
    of the cells kept so far and the (mu, sigma) bands that kept them. Each round is one aggregation
    over the cells inside every band, for the points that lost cells in the round before.
    """
    spark = cells.sparkSession
    values = reliable_checkpoint(spark, present_cells(cells).select("pointName", F.col("mean").alias("x")))

    def moments(rows: DataFrame) -> DataFrame:
        return rows.groupBy("pointName").agg(F.count(F.lit(1)).alias("kept"), F.avg("x").alias("mu"),
                                             F.stddev_pop("x").alias("sigma"))

    def inside(band):
        return F.abs(F.col("x") - band["mu"]) <= limit * band["sigma"]

    state = reliable_checkpoint(spark, moments(values).withColumns({
        "total": F.col("kept"), "bands": F.array(F.struct("mu", "sigma")), "rounds": F.lit(0), "active": F.lit(True)}))
    for _ in range(max_rounds):
        bands = checked_broadcast(state.filter("active").select("pointName", "bands"))
        found = moments(values.join(bands, "pointName").filter(F.forall("bands", inside))).select(
            "pointName", F.struct("kept", "mu", "sigma").alias("now"))
        left = F.coalesce("now.kept", F.lit(0))
        changed = F.col("active") & (left < F.col("kept"))
        state = reliable_checkpoint(spark, state.join(found, "pointName", "left").select(
            "pointName", "total", F.when(changed, left).otherwise(F.col("kept")).alias("kept"),
            *(F.when(changed, F.col(f"now.{c}")).otherwise(F.col(c)).alias(c) for c in ("mu", "sigma")),
            F.when(changed & (left > 0), F.concat("bands", F.array(F.struct("now.mu", "now.sigma"))))
            .otherwise(F.col("bands")).alias("bands"),
            (F.col("rounds") + changed.cast("int")).alias("rounds"), (changed & (left > 0)).alias("active")))
        if state.filter("active").isEmpty():
            break
    return state.select("pointName", "mu", "sigma", "kept", (F.col("total") - F.col("kept")).alias("dropped"), "rounds")


def fill_gaps_linear(cells: DataFrame, interval_minutes: int = 15,
                     max_gap_minutes: int = 360) -> DataFrame:
    """Grid slots of each series and point, filled by linear interpolation in time.

    The grid starts at the point's first wall. Every pair of consecutive cells emits the slots
    strictly between them (when they are at most ``max_gap_minutes`` apart); cells on the grid
    emit their own slot.
    """
    step = interval_minutes * 60 * 1_000_000
    base = present_cells(cells).select(*POINT_KEY, "wall", F.col("mean").alias("v"))
    order = Window.partitionBy(*POINT_KEY).orderBy("wall")
    span = Window.partitionBy(*POINT_KEY)
    paired = base.withColumns({
        "first": F.min("wall").over(span),
        "next_wall": F.lead("wall").over(order),
        "next_v": F.lead("v").over(order),
    })
    offset = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("wall"))
    gap = F.timestamp_diff("MICROSECOND", F.col("wall"), F.col("next_wall"))
    # The slots of a cell: its own, if it is on the grid, and those before the next cell.
    below = F.floor(offset / step)
    first_index = F.when(offset % step == 0, below).otherwise(below + 1)
    last_index = F.when(gap <= max_gap_minutes * 60_000_000, F.ceil((offset + gap) / step) - 1).otherwise(below)
    slots = paired.withColumn("k", F.explode(
        F.when(last_index >= first_index, F.sequence(first_index, last_index))))
    slots = slots.withColumn("slot", F.timestamp_add("MICROSECOND", F.col("k") * step, F.col("first")))
    frac = (F.timestamp_diff("MICROSECOND", F.col("wall"), F.col("slot"))
            / F.timestamp_diff("MICROSECOND", F.col("wall"), F.col("next_wall")))
    own = F.col("slot") == F.col("wall")
    return slots.select(*POINT_KEY, "slot", F.when(own, F.col("v")).otherwise(
        F.col("v") + (F.col("next_v") - F.col("v")) * frac).alias("value"), (~own).alias("filled"))


def forecast_building_load(cells: DataFrame, half_life_days: float = 7.0,
                           zone: str = DEFAULT_ZONE,
                           minutes: int = DEFAULT_SHIFT_MINUTES) -> DataFrame:
    """Next-day hourly kW forecast per building from a recency-weighted seasonal profile.

    The history is each building's whole hourly demand (as in :func:`hourly_building_demand`). The profile for an hour of day
    and day type (weekday or weekend) is the mean demand of matching hours, weighted by
    0.5 ** (age in days / half_life_days); a day type with no history falls back to the hour's
    profile over all days. The forecast covers the 24 local hours of the day after the
    building's last observed day. Every step is a grouping per building and hour of day.
    """
    demand = hourly_building_demand(cells, zone, minutes).withColumn("day", F.to_date("hour"))
    last = demand.groupBy("building").agg(F.max("day").alias("last_day"))
    recent = (demand.join(last, "building")
              .withColumn("age", F.datediff("last_day", "day")))
    weekend = F.dayofweek("day").isin(1, 7)
    weighted = recent.withColumns({
        "hour_of_day": F.hour("hour"), "weekend": weekend,
        "w": F.pow(F.lit(0.5), F.col("age") / half_life_days)})

    def profile(keys):
        return weighted.groupBy("building", *keys).agg(
            (F.sum(F.col("w") * F.col("kw")) / F.sum("w")).alias("kw"),
            F.count_distinct("day").alias("days"))

    by_type = profile(["hour_of_day", "weekend"])
    by_hour = profile(["hour_of_day"]).withColumnsRenamed({"kw": "kw_all", "days": "days_all"})
    target = last.select("building", F.date_add("last_day", 1).alias("day"))
    slots = target.select("building", "day",
                          F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    slots = slots.withColumn("weekend", F.dayofweek("day").isin(1, 7))
    joined = (slots.join(by_type, ["building", "hour_of_day", "weekend"], "left")
              .join(by_hour, ["building", "hour_of_day"], "left"))
    return joined.filter(F.col("kw_all").isNotNull()).select(
        "building",
        F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"),
                             F.col("hour_of_day"), F.lit(0), F.lit(0)).alias("hour"),
        F.coalesce(F.col("kw"), F.col("kw_all")).alias("kw_forecast"),
        F.coalesce(F.col("days"), F.col("days_all")).alias("basis_days"),
        F.when(F.col("kw").isNotNull(), F.lit("day_type_profile"))
        .otherwise(F.lit("hour_profile")).alias("method"))


def learned_anomaly_scores(cells: DataFrame, threshold: float = 5.0,
                           accuracy: int = 10_000) -> DataFrame:
    """Robust anomaly score of every cell against its device, point and hour-of-day model.

    The model of normal behaviour per (building, device, pointName, hour of day) is the median
    of the cell means and their median absolute deviation (MAD), both approximate quantiles
    computed by grouping. score = |mean - median| / (1.4826 * MAD); a cell is anomalous when the
    score exceeds ``threshold``. Groups whose MAD is 0 score 0 at the median and are otherwise
    anomalous with an infinite score.
    """
    key = Window.partitionBy(*DEVICE_POINT, "hour_of_day")
    present = present_cells(cells).withColumn("hour_of_day", F.hour("wall"))
    # Windows over one key share a shuffle and a sort, and no cell has to be joined to its model.
    deviations = (present.withColumns({"expected": F.percentile_approx("mean", 0.5, accuracy).over(key),
                                       "support": F.count(F.lit(1)).over(key)})
                  .withColumn("dev", F.abs(F.col("mean") - F.col("expected"))))
    scored = (deviations.withColumn("scale", F.percentile_approx("dev", 0.5, accuracy).over(key) * 1.4826)
              .withColumn("score", F.when(F.col("scale") > 0, F.col("dev") / F.col("scale"))
                          .when(F.col("dev") == 0, F.lit(0.0)).otherwise(F.lit(float("inf")))))
    return scored.select(*SERIES_KEY, "wall", "pointName", "mean", "expected", "scale", "support",
                         "score", (F.col("score") > threshold).alias("anomalous"))
