"""ISO-8601 text to and from zoneless timestamps.

Event times travel as naive UTC text. A trailing ``Z`` or ``+hh:mm`` offset is
dropped, not applied, so ``10:00+02:00`` reads as ``10:00``. A date alone means
midnight. Any other text reads as null, never as an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .ids import END

# Date, optional time with up to six fraction digits, optional zone suffix after the time.
ISO_LOCAL = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)(?:Z|[+-][0-9]{2}:[0-9]{2})?)?"
    + END
)


def parse_iso_timestamp(text: Column | str) -> Column:
    """Zoneless timestamp of ISO text, or null when the text does not follow the rule."""
    text = F.col(text) if isinstance(text, str) else text
    date_part = F.regexp_extract(text, ISO_LOCAL, 1)
    time_part = F.regexp_extract(text, ISO_LOCAL, 2)
    local = F.concat(date_part, F.lit(" "), F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part))
    return F.when(text.rlike(ISO_LOCAL), local.try_cast("timestamp_ntz"))


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A zoneless timestamp literal built from ISO text, so no time zone of the Python process applies."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def format_iso_timestamp(ts: Column | str) -> Column:
    """``yyyy-mm-ddThh:mm:ss.ffffff``, leaving out the fraction when it is zero."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from one zoneless time to another, microseconds as a fraction; the session time zone plays no part."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double")
