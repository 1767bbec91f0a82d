"""Wall-clock parsing, daylight-saving classification, the elapsed shift and local rendering.

Everything works on ``TIMESTAMP_NTZ`` so that results never depend on the session time zone.
A wall time is a local time without zone; an instant is kept as its UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Los_Angeles"
DEFAULT_SHIFT_MINUTES = 15

# ISO 8601 local date-time: a date, optionally T or one space and HH:mm, optional :ss and an
# optional fraction of up to six digits.
_ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?\z"
# Compact basic form yyyyMMddTHHmmss.
_COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})\z"
# A trailing designator that makes the text an instant rather than a wall time.
_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

# Probes used to find the other offsets in force around an instant. A time is ambiguous when a
# second instant, at one of the neighbouring offsets, shows the same local time.
_PROBE_HOURS = (-26, 26)


def _has_seconds(text: Column) -> Column:
    """True for text laid out as yyyy-MM-ddTHH:mm:ss, or with a space for the T, if it casts at all.

    Most times are, and need no slow pattern. Of 19 characters that cast, a dash, a colon and a digit
    in these places leave no other layout.
    """
    at = lambda i: F.substring(text, i, 1)
    return (F.length(text) == 19) & (at(5) == "-") & (at(17) == ":") & at(19).between("0", "9")


def _to_wall(text: Column) -> Column:
    expanded = F.regexp_replace(text, _COMPACT, "$1-$2-$3 $4:$5:$6")
    return F.when(_has_seconds(text) | text.rlike(_ISO_LOCAL), text.try_cast("timestamp_ntz")).when(
        text.rlike(_COMPACT), expanded.try_cast("timestamp_ntz"))


def parse_wall(text: Column) -> Column:
    """Wall time of ISO 8601 local text, or null when it does not parse or carries an offset."""
    return _to_wall(text)


def wall_status(text: Column) -> Column:
    """'ok' for a parsed wall time, 'offset' for valid text ending in Z or +hh:mm, else 'bad'.

    Null text gives null.
    """
    body = F.regexp_replace(text, _OFFSET, "")
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(_to_wall(text).isNotNull(), F.lit("ok"))
        .when(text.rlike(_OFFSET) & _to_wall(body).isNotNull(), F.lit("offset"))
        .otherwise(F.lit("bad"))
    )


def to_local(utc: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Local wall time in ``zone`` of an instant held as UTC wall time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def to_utc(wall: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Instant (as UTC wall time) of a local wall time; Spark picks the earlier instant."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), wall)


def dst_status(wall: Column, zone: str = DEFAULT_ZONE) -> Column:
    """'gap' when no instant shows ``wall``, 'ambiguous' when two do, else 'ok'."""
    u = to_utc(wall, zone)
    gap = to_local(u, zone) != wall
    ambiguous = F.lit(False)
    for hours in _PROBE_HOURS:
        probe = u + F.make_dt_interval(hours=F.lit(hours))
        offset = to_local(probe, zone) - probe
        other = wall - offset
        ambiguous = ambiguous | ((other != u) & (to_local(other, zone) == wall))
    return (
        F.when(wall.isNull(), F.lit(None).cast("string"))
        .when(gap, F.lit("gap"))
        .when(ambiguous, F.lit("ambiguous"))
        .otherwise(F.lit("ok"))
    )


def unique_instant(wall: Column, zone: str = DEFAULT_ZONE) -> Column:
    """UTC instant of ``wall`` when it is unique (status ok), else null."""
    return F.when(dst_status(wall, zone) == "ok", to_utc(wall, zone))


def shift(utc: Column, minutes: int = DEFAULT_SHIFT_MINUTES) -> Column:
    """Add elapsed minutes to an instant."""
    return utc + F.make_dt_interval(mins=F.lit(minutes))


def shifted_instant(wall: Column, zone: str = DEFAULT_ZONE,
                    minutes: int = DEFAULT_SHIFT_MINUTES) -> Column:
    """Corrected time of a wall reading: its unique instant plus the shift; null if ambiguous."""
    return shift(unique_instant(wall, zone), minutes)


def local_date(utc: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar date in ``zone`` of an instant."""
    return F.to_date(to_local(utc, zone))


def render_wall(ts: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss, with six fractional digits only when they are not all zero."""
    base = F.substring(ts.cast("string"), 1, 19)
    micros = (F.extract(F.lit("SECOND"), ts) * 1000000 % 1000000).cast("long")
    frac = F.when(micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(base, F.coalesce(frac, F.lit("")))


def render_local(utc: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Local text with offset, such as 2025-01-15 00:15:00-08:00; null for a null instant."""
    local = to_local(utc, zone)
    offset_min = F.timestamp_diff("MINUTE", utc, local)
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    absolute = F.abs(offset_min)
    hh = F.lpad(F.floor(absolute / 60).cast("string"), 2, "0")
    mm = F.lpad((absolute % 60).cast("string"), 2, "0")
    return F.when(utc.isNotNull(), F.concat(render_wall(local), sign, hh, F.lit(":"), mm))


def parse_local(text: Column) -> Column:
    """The instant of local text with offset, as :func:`render_local` writes it; null if it is none."""
    wall = F.substring(text, F.lit(1), F.length(text) - 6).try_cast("timestamp_ntz")
    offset = F.regexp_extract(text, r"([+-])([0-9]{2}):([0-9]{2})\z", 2).try_cast("int") * 60 \
        + F.regexp_extract(text, r"([+-])([0-9]{2}):([0-9]{2})\z", 3).try_cast("int")
    west = F.substring(text, -6, 1) == "-"
    return F.timestamp_add("MINUTE", F.when(west, offset).otherwise(-offset), wall)
