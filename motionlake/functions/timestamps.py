"""Parsing of raw local-time text into UTC instants.

Raw times are wall-clock text in a fixed zone with no offset, written as
``2016-02-17 11:25:00.120``, ``2016-02-17 11:25:00.120000`` or
``2016-02-17T11:25:00.1200000``. The text is cut to 26 characters (a seventh
fraction digit is noise below a microsecond and is dropped, not rounded),
read as wall-clock time in the zone and returned as a UTC ``TIMESTAMP``.

The wall clock is parsed once per row; the daylight-saving check runs only
on rows dated on a day the zone changes its offset.
"""

from __future__ import annotations

import datetime
import functools
import zoneinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlake.constants import RAW_ZONE, TIMESTAMP_TEXT_LEN

#: Accepted shape of the cut text: date, space or 'T', time, 3 to 6 fraction digits.
VALID_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\.\d{3,6}$"

#: Text forms reported by the format census.
FORM_PATTERNS = (
    ("ms", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"),
    ("us", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}$"),
    ("us7", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{7}$"),
)


def cut_text(text: Column) -> Column:
    """The first 26 characters of the raw text."""
    return F.substring(text, 1, TIMESTAMP_TEXT_LEN)


def wall_clock(text: Column) -> Column:
    """The cut text as a zone-less wall-clock time, or NULL when it is not a valid time."""
    cut = cut_text(text)
    return F.when(cut.rlike(VALID_TEXT), cut.try_cast("timestamp_ntz"))


#: Years whose clock changes are listed in advance; in others every time is checked exactly.
FIRST_YEAR, LAST_YEAR = 1900, 2100


@functools.lru_cache(maxsize=16)
def transition_dates(zone: str = RAW_ZONE, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> tuple:
    """Local dates on which ``zone`` changes its UTC offset, derived from the zone rules.

    Only wall times on these dates can be non-existent or ambiguous, so the
    exact (and costlier) check runs on those rows alone. Empty when the
    zone rules are not available to Python; the exact check then runs on
    every row.
    """
    try:
        tz = zoneinfo.ZoneInfo(zone)
    except (zoneinfo.ZoneInfoNotFoundError, ValueError):
        return ()
    dates = []
    day = datetime.date(first_year, 1, 1)
    prev = datetime.datetime(first_year - 1, 12, 31, 12, tzinfo=tz).utcoffset()
    while day.year <= last_year:
        off = datetime.datetime(day.year, day.month, day.day, 12, tzinfo=tz).utcoffset()
        if off != prev:
            dates += [day - datetime.timedelta(days=1), day]
        prev = off
        day += datetime.timedelta(days=1)
    return tuple(sorted(set(dates)))


def _dst_exact(wall: Column, zone: str) -> Column:
    z = F.lit(zone)
    utc = F.convert_timezone(z, F.lit("UTC"), wall)
    back = F.convert_timezone(F.lit("UTC"), z, utc)
    hour = F.expr("INTERVAL 1 HOUR")
    later = F.convert_timezone(F.lit("UTC"), z, utc + hour)
    earlier = F.convert_timezone(F.lit("UTC"), z, utc - hour)
    return (
        F.when(back != wall, F.lit("nonexistent"))
        .when((later == wall) | (earlier == wall), F.lit("ambiguous"))
    )


def dst_problem(wall: Column, zone: str = RAW_ZONE) -> Column:
    """'nonexistent' for a wall time skipped by a spring-forward change, 'ambiguous' for one
    repeated by a fall-back change, else NULL.

    A time does not exist if wall -> UTC -> wall changes it; it is ambiguous if the
    instant one hour later or earlier shows the same wall time.
    """
    dates = transition_dates(zone)
    if not dates:
        return _dst_exact(wall, zone)
    first, end = (F.expr(f"TIMESTAMP_NTZ'{year}-01-01 00:00:00'") for year in (FIRST_YEAR, LAST_YEAR + 1))
    return F.when(F.to_date(wall).isin(list(dates)) | (wall < first) | (wall >= end), _dst_exact(wall, zone))


def instant(wall: Column, zone: str = RAW_ZONE) -> Column:
    """The UTC instant of a wall-clock time in ``zone``, to the microsecond.

    Relies on the UTC session time zone that :func:`motionlake.session.configure` sets.
    """
    return F.to_utc_timestamp(wall.cast("timestamp"), zone)


def try_parse_local(text: Column, zone: str = RAW_ZONE) -> Column:
    """UTC instant of the text, or NULL if it is malformed, non-existent or ambiguous."""
    wall = wall_clock(text)
    return F.when(wall.isNotNull() & dst_problem(wall, zone).isNull(), instant(wall, zone))


def local_to_utc(wall: Column, text: Column, zone: str = RAW_ZONE) -> Column:
    """UTC instant of an already computed wall clock; raises on malformed, non-existent or
    ambiguous local times (``text`` is only used in the message)."""
    problem = dst_problem(wall, zone)
    return (
        F.when(text.isNull(), F.lit(None).cast("timestamp"))
        .when(wall.isNull(), F.raise_error(F.concat(F.lit("malformed timestamp text: "), text)))
        .when(problem.isNotNull(),
              F.raise_error(F.concat(F.lit("local time is "), problem, F.lit(": "), text)))
        .otherwise(instant(wall, zone))
    )


def parse_local(text: Column, zone: str = RAW_ZONE) -> Column:
    """UTC instant of the text; raises on malformed, non-existent or ambiguous local times.

    For large scans prefer :func:`with_wall_clock` with :func:`instant_of_wall`.
    """
    return local_to_utc(wall_clock(text), text, zone)


WALL_COL = "_wall"


def with_wall_clock(df: DataFrame, text_col: str = "Timestamp") -> DataFrame:
    """Add the wall clock of ``text_col`` as a column of its own, so expressions that use it
    several times do not re-parse the text (the optimizer keeps a non-trivial column that is
    referenced more than once in its own projection)."""
    return df.withColumn(WALL_COL, wall_clock(F.col(text_col)))


def instant_of_wall(text_col: str = "Timestamp", zone: str = RAW_ZONE) -> Column:
    """The strict UTC instant, for a frame prepared by :func:`with_wall_clock`."""
    return local_to_utc(F.col(WALL_COL), F.col(text_col), zone)


def timestamp_form(text: Column) -> Column:
    """'ms', 'us' or 'us7' for the three known text forms, 'other' for anything else."""
    expr = F.when(text.isNull(), F.lit("other"))
    for name, pattern in FORM_PATTERNS:
        expr = expr.when(text.rlike(pattern), F.lit(name))
    return expr.otherwise(F.lit("other"))


def epoch_us(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    return F.unix_micros(ts)


def from_epoch_us(us: Column) -> Column:
    """TIMESTAMP from microseconds since the epoch."""
    return F.timestamp_micros(us)
