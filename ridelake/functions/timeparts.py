"""Calendar fields of the pickup time text.

``pickup_datetime`` stays text through every layer. Its calendar fields come
from the wall-clock time written in it; a zone suffix (`` UTC``, ``+00:00``,
``-05:00``) is ignored rather than applied, so ``2015-01-10 23:32:00-05:00``
falls on 2015-01-10 at hour 23. The cast to ``timestamp_ntz`` does exactly
that. Under ANSI mode an unparseable text fails the build instead of silently
producing NULL dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of a pickup time, for the format audit.
BARE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
UTC_SUFFIX_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"
OFFSET_SUFFIX_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


def wall_clock(text: Column, strict: bool = True) -> Column:
    """Zoneless timestamp of the text; strict raises on bad text, lenient gives NULL."""
    return text.cast("timestamp_ntz") if strict else text.try_cast("timestamp_ntz")


def pickup_date(ts: Column) -> Column:
    return ts.cast("date")


def pickup_hour(ts: Column) -> Column:
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(ts) - 1


def time_form(text: Column) -> Column:
    """Which spelling a pickup time uses: null, utc_suffix, offset_suffix, bare or other."""
    return (F.when(text.isNull(), F.lit("null"))
            .when(text.rlike(UTC_SUFFIX_PATTERN), F.lit("utc_suffix"))
            .when(text.rlike(OFFSET_SUFFIX_PATTERN), F.lit("offset_suffix"))
            .when(text.rlike(BARE_PATTERN), F.lit("bare"))
            .otherwise(F.lit("other")))
