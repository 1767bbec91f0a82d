"""Daylight-saving status, instants and local times of rows, from a table of the zone's transitions.

Converting every row between zones is costly, while the answer only changes at transitions. These
are listed once per zone and become literal arrays with a slot for every few months, so each row
looks up its slot and compares a few bounds: no join, no pass over the data to find its times. Times
in years that the table does not cover are converted one by one. The expressions are kept short,
since Java interprets methods of more than 8,000 bytes instead of compiling them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.timestamps import (DEFAULT_SHIFT_MINUTES, DEFAULT_ZONE, dst_status,
                                           render_wall, to_local, to_utc)

#: Years whose transitions are listed.
FIRST_YEAR, LAST_YEAR = 1970, 2099
#: Days of a slot of the table: few enough that most slots hold one transition at most.
SLOT_DAYS = 120
#: What stands in place of an offset where a wall time has no instant or two.
GAP, AMBIGUOUS = 1_000_000, 1_000_001

_EPOCH = datetime(1970, 1, 1)
Bound = tuple[int, int]


@cache
def transitions(zone: str) -> list[tuple[int, int, int]]:
    """The zone's transitions: the second since 1970 in UTC, and the offsets before and after it."""
    rules = ZoneInfo(zone)
    offset = lambda second: int((_EPOCH + timedelta(seconds=second)).replace(tzinfo=ZoneInfo("UTC"))
                                .astimezone(rules).utcoffset().total_seconds())
    found, step = [], 86_400
    start, end = (int((datetime(y, 1, 1) - _EPOCH).total_seconds()) for y in (FIRST_YEAR - 1, LAST_YEAR + 2))
    before = offset(start) if start >= 0 else offset(0)
    for day in range(max(start, 0), end, step):
        after = offset(day + step)
        if after != before:
            low, high = day, day + step
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if offset(middle) == before else (low, middle)
            found.append((high, before, after))
            before = after
    return found


def _wall_bounds(zone: str) -> list[Bound]:
    """From which wall second on which offset, GAP or AMBIGUOUS holds."""
    bounds = []
    for at, before, after in transitions(zone):
        bounds += [(at + min(before, after), GAP if after > before else AMBIGUOUS), (at + max(before, after), after)]
    return bounds


def _instant_bounds(zone: str) -> list[Bound]:
    """From which second in UTC on which offset holds."""
    return [(at, after) for at, _, after in transitions(zone)]


def _timestamp(second: int) -> str:
    return f"TIMESTAMP_NTZ'{_EPOCH + timedelta(seconds=second)}'"


@cache
def _by_slot(bounds_of: Callable[[str], list[Bound]], zone: str) -> tuple[int, str, str]:
    """The most bounds of a slot, and as SQL arrays the bounds and values of all slots."""
    bounds, starts, values = bounds_of(zone), [], []
    end = int((datetime(LAST_YEAR + 1, 1, 1) - _EPOCH).total_seconds())
    length = SLOT_DAYS * 86_400
    own = [[b for b in bounds if a <= b[0] < a + length] for a in range(0, end, length)]
    most = max(map(len, own))
    moves = transitions(zone)
    value = moves[0][1] if moves else int(ZoneInfo(zone).utcoffset(_EPOCH).total_seconds())
    for found in own:
        starts += [_timestamp(b) for b, _ in found] + [_timestamp(end + length)] * (most - len(found))
        values += [str(value), *(str(v) for _, v in found)] + ["0"] * (most - len(found))
        value = found[-1][1] if found else value
    return most, f"array({', '.join(starts)})", f"array({', '.join(values)})"


def _look_up(bounds_of: Callable[[str], list[Bound]], zone: str, ts: Column, otherwise: Column) -> Column:
    most, starts, values = _by_slot(bounds_of, zone)
    slot = F.floor(F.datediff(ts, F.lit(_EPOCH.date())) / SLOT_DAYS).cast("int")
    passed = sum((F.when(ts >= F.get(F.expr(starts), slot * most + i), 1).otherwise(0) for i in range(most)), F.lit(0))
    # Times outside the table have no entry.
    return F.coalesce(F.get(F.expr(values), slot * (most + 1) + passed), otherwise)


def _converted_offset(wall: Column, zone: str) -> Column:
    """The same as :func:`wall_offset`, converted without the table.

    Of two instants Spark takes the earlier, so the other one has the offset in force a day later.
    """
    day = F.expr("INTERVAL '26' HOUR")
    utc, later = to_utc(wall, zone), to_utc(wall + day, zone) - day
    return F.when(to_local(utc, zone) != wall, GAP).when((later != utc) & (to_local(later, zone) == wall), AMBIGUOUS).otherwise(
        F.timestamp_diff("SECOND", utc, wall))


def wall_offset(wall: Column, zone: str = DEFAULT_ZONE) -> Column:
    """The UTC offset in seconds of a wall time, or GAP or AMBIGUOUS; null for a null time."""
    return F.when(wall.isNotNull(), _look_up(_wall_bounds, zone, wall, _converted_offset(wall, zone)))


def instant_offset(utc: Column, zone: str = DEFAULT_ZONE) -> Column:
    """The UTC offset in seconds at an instant held as UTC wall time."""
    return _look_up(_instant_bounds, zone, utc, F.timestamp_diff("SECOND", utc, to_local(utc, zone)))


def _status(offset: Column) -> Column:
    return F.when(offset == GAP, F.lit("gap")).when(offset == AMBIGUOUS, F.lit("ambiguous")).when(
        offset.isNotNull(), F.lit("ok"))


def with_wall_status(df: DataFrame, wall: str = "wall", zone: str = DEFAULT_ZONE) -> DataFrame:
    """Adds ``dst`` ('ok', 'ambiguous', 'gap'; null for a null wall)."""
    # The offset is a column of its own, so that it is looked up once.
    return df.withColumn("_offset", wall_offset(F.col(wall), zone)).withColumn("dst", _status(F.col("_offset"))).drop("_offset")


def with_corrected_time(df: DataFrame, wall: str = "wall", zone: str = DEFAULT_ZONE,
                        minutes: int = DEFAULT_SHIFT_MINUTES, local: bool = False) -> DataFrame:
    """Adds ``dst`` and ``ts_utc`` (the unique instant plus the shift, null unless ok).

    With ``local``, also adds ``local`` (the corrected time in ``zone``) and ``ts_local`` (its
    text with the UTC offset, such as 2025-01-15 00:15:00-08:00).
    """
    offset = F.col("_offset")
    out = df.withColumn("_offset", wall_offset(F.col(wall), zone)).withColumns({
        "dst": _status(offset),
        "ts_utc": F.when(offset < GAP, F.timestamp_add("SECOND", 60 * minutes - offset, F.col(wall)))})
    if local:
        out = out.withColumn("_offset", F.when(F.col("ts_utc").isNotNull(), instant_offset(F.col("ts_utc"), zone)))
        out = out.withColumn("local", F.timestamp_add("SECOND", offset, F.col("ts_utc")))
        sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
        absolute = F.floor(F.abs(offset) / 60)
        out = out.withColumn("ts_local", F.concat(
            render_wall(F.col("local")), sign, F.lpad(F.floor(absolute / 60).cast("string"), 2, "0"), F.lit(":"),
            F.lpad((absolute % 60).cast("string"), 2, "0")))
    return out.drop("_offset")
