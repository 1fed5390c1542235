"""Daily time sections of the crawl schedule.

Runs are scheduled in three windows a day.  A window whose end is earlier
than its start crosses midnight; its after-midnight rows belong to the
previous business day.  Ends are inclusive to the microsecond.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.timestamps import MICROS_PER_HOUR, micros_since_midnight


def _clock_micros(hhmmss: str) -> int:
    h, m, s = (int(x) for x in hhmmss.split(":"))
    return ((h * 60 + m) * 60 + s) * 1_000_000


@dataclass(frozen=True)
class Section:
    label: str
    start: str
    end: str

    @property
    def start_us(self) -> int:
        return _clock_micros(self.start)

    @property
    def end_us(self) -> int:
        return _clock_micros(self.end)

    @property
    def crosses_midnight(self) -> bool:
        return self.end_us < self.start_us

    def contains(self, time_us: Column) -> Column:
        if self.crosses_midnight:
            return (time_us >= F.lit(self.start_us)) | (time_us <= F.lit(self.end_us))
        return (time_us >= F.lit(self.start_us)) & (time_us <= F.lit(self.end_us))


# The three daily crawl windows: label, start and end (inclusive), local time.
DEFAULT_SECTIONS = (
    Section("10h-13h", "10:00:00", "13:00:00"),
    Section("15h30-17h30", "15:30:00", "17:30:00"),
    Section("20h30-1h", "20:30:00", "01:00:00"),
)


def section_label(ts: Column, sections=DEFAULT_SECTIONS) -> Column:
    """The label of the first section that contains the time of day, else NULL."""
    t = micros_since_midnight(ts)
    expr = None
    for s in sections:
        expr = F.when(s.contains(t), F.lit(s.label)) if expr is None else expr.when(s.contains(t), F.lit(s.label))
    return expr


def business_date(ts: Column, section: Column, sections=DEFAULT_SECTIONS) -> Column:
    """Calendar date, moved back a day for rows of a midnight-crossing section
    taken during hour 0 (so exactly 01:00:00 keeps its own date)."""
    date = F.to_date(ts)
    night = [s.label for s in sections if s.crosses_midnight]
    if not night:
        return date
    t = micros_since_midnight(ts)
    return F.when(section.isin(night) & (t < F.lit(MICROS_PER_HOUR)), F.date_sub(date, 1)).otherwise(date)


def section_column_name(label: str) -> str:
    """Column-safe name of a section label, e.g. ``10h-13h`` -> ``n_10h_13h``."""
    return "n_" + label.replace("-", "_")
