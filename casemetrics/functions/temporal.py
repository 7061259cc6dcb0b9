"""Date parsing for the mixed layouts found in the exports.

The exports write one column of dates in several layouts (see
``config.DATE_FORMATS``).  Each layout is recognised by a strict regular
expression and then cast to a timestamp without time zone, which gives null for
impossible dates such as ``31/31/2026``.  Everything stays a native expression, so
it runs inside whole-stage code generation and never depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemetrics.functions.text import ustrip

# yyyy-MM-dd, optionally followed by ' HH:mm:ss' or 'THH:mm:ss'.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?$"
CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
# M/d/yyyy, optionally followed by ' h:mm:ss AM' or ' h:mm:ss PM' with hours from 1 to 12.
US_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?:( (?:0?[1-9]|1[0-2]):\d{2}:\d{2}) [AP]M)?$"


def parse_export_ts(c: Column | str) -> Column:
    """Trimmed text in any export date layout to timestamp_ntz, else null.

    American dates are rewritten in ISO order; 12 AM is midnight, 12 PM is noon.
    """
    s = ustrip(F.col(c) if isinstance(c, str) else c)
    us = F.regexp_replace(s, US_PATTERN, "$3-$1-$2$4").try_cast("timestamp_ntz")
    noon = F.hour(us) == 12
    shift = F.when(s.endswith("PM") & ~noon, 12).when(s.endswith("AM") & noon, -12).otherwise(0)
    return (
        F.when(s.rlike(ISO_PATTERN), s.try_cast("timestamp_ntz"))
        .when(s.rlike(US_PATTERN), us + F.make_dt_interval(hours=shift))
    )


def parse_clock_ts(c: Column | str) -> Column:
    """Trimmed ISO text with a time of day to timestamp_ntz, else null."""
    s = ustrip(c)
    return F.when(s.rlike(CLOCK_PATTERN), s.try_cast("timestamp_ntz"))


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number (1-53) of a timestamp; null stays null."""
    return F.weekofyear(ts).cast("int")


def iso_week_year(ts: Column) -> Column:
    """ISO-8601 week-based year of a timestamp."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")


def days_between(end: Column, start: Column) -> Column:
    """Elapsed time from start to end in fractional days (seconds / 86,400)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(86_400_000_000.0)


def ntz_literal(ts: dt.datetime) -> Column:
    """A timestamp-without-zone literal with exactly this wall-clock time.

    ``F.lit`` of a naive ``datetime`` builds a zone-aware timestamp through
    the Python process's zone, which shifts against ``timestamp_ntz``
    columns whenever the session zone differs; text cast to
    ``timestamp_ntz`` is exact and still folds to a literal for pushdown.
    """
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def ntz_literals(values: Iterable[dt.datetime]) -> list[Column]:
    return [ntz_literal(v) for v in values]
