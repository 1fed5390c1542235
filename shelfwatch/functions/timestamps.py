"""Timestamp parsing and time-of-day helpers for zone-less local timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full ISO date-time: date, 'T' or space, hh:mm:ss and up to six fraction digits.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# The save time written into snapshot file names: ..._yyyyMMdd_HHmmss.json
FILE_TIME_PATTERN = r"(\d{8}_\d{6})(?!.*\d{8}_\d{6})"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime`` (or ISO text).

    ``F.lit(datetime)`` makes a zoned timestamp, and comparing it with a
    ``timestamp_ntz`` column converts through the session time zone; a literal
    cast from ISO text keeps the wall-clock value whatever the zone.  The cast
    of a constant is folded, so the predicate still reaches the Parquet scan.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def parse_iso_timestamp(text: Column, strict: bool = False, label: str = "timestamp") -> Column:
    """ISO text to ``timestamp_ntz``; fractional seconds may come and go.

    Lenient mode gives NULL for text that is not a full ISO date-time (Spark's
    own cast would accept partial forms such as a bare date).  Strict mode
    fails the job on the first such value and names it.
    """
    ok = text.rlike(ISO_DATETIME)
    parsed = F.when(ok, text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return (F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(parsed.isNull(), F.raise_error(F.concat(F.lit(f"unparseable {label}: "), text)).cast("timestamp_ntz"))
            .otherwise(parsed))


def file_name_time(path: Column) -> Column:
    """The ``yyyyMMdd_HHmmss`` time in the last path segment, NULL when absent."""
    last_segment = F.regexp_extract(path, r"([^/]*)$", 1)
    stamp = F.regexp_extract(last_segment, FILE_TIME_PATTERN, 1)
    # Rewritten as ISO text and cast without a zone: a reading that the session's zone skips or repeats stays as written.
    iso = F.regexp_replace(stamp, r"^(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})$", "$1-$2-$3 $4:$5:$6")
    return F.when(stamp != "", iso.try_cast("timestamp_ntz"))


def micros_since_midnight(ts: Column) -> Column:
    """Time of day of a ``timestamp_ntz`` in microseconds.

    Built from the wall-clock fields, so no session time zone (and no
    daylight-saving gap) enters the arithmetic.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)  # decimal(8,6): seconds with the fraction
    return (F.hour(ts).cast("long") * F.lit(MICROS_PER_HOUR)
            + F.minute(ts).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of the wall-clock reading (zone-free)."""
    return F.unix_date(F.to_date(ts)).cast("long") * F.lit(MICROS_PER_DAY) + micros_since_midnight(ts)


def micros_between(start: Column, end: Column) -> Column:
    """Wall-clock microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return wall_clock_micros(end) - wall_clock_micros(start)
