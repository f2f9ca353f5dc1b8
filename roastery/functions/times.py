"""Raw time text → UTC timestamps, and the calendar expressions built on them.

Raw time text is mostly ``dd-MM-yyyy HH:mm:ss``, read day first in UTC. A few
values use ``d-M-yyyy`` (midnight), ``d/M/yyyy H:mm``, or ISO
``yyyy-MM-dd HH:mm:ss`` with up to six fraction digits and an optional UTC
offset such as ``+07:00``. Each spelling is recognised by its shape first, so
no value is ever read month first, and impossible dates (``31-02-2024``),
null tokens and any other text parse to NULL instead of failing the job.
All expressions are JVM-side and run inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from roastery.functions.nulls import is_missing_text

# Shapes of the accepted spellings.
DAY_FIRST_DASH = r"^\d{1,2}-\d{1,2}-\d{4}$"
DAY_FIRST_SLASH = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"
ISO_UTC_OR_OFFSET = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}:\d{2})?$"

# Datetime patterns applied once the shape matched.
DASH_PATTERN = "d-M-yyyy"
SLASH_PATTERN = "d/M/yyyy H:mm"

# The dominant spelling, parsed first: 19 characters, every field fixed-width.
MAIN_PATTERN = "dd-MM-yyyy HH:mm:ss"
MAIN_LENGTH = 19


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Lenient day-first parse of raw time text into a UTC timestamp.

    Requires the session time zone to be UTC (see ``roastery.session.use_utc``);
    ISO text with an offset is converted to its UTC instant.
    """
    s = _col(c)
    # Fast path for the dominant spelling: a fixed-width pattern on a 19-character
    # value accepts exactly that shape, without running the shape tests.
    main = F.when(F.length(s) == MAIN_LENGTH, F.try_to_timestamp(s, F.lit(MAIN_PATTERN)))
    other = (
        F.when(s.rlike(DAY_FIRST_DASH), F.try_to_timestamp(s, F.lit(DASH_PATTERN)))
        .when(s.rlike(DAY_FIRST_SLASH), F.try_to_timestamp(s, F.lit(SLASH_PATTERN)))
        .when(s.rlike(ISO_UTC_OR_OFFSET), s.try_cast("timestamp"))
    )
    return F.coalesce(main, other)


def is_unparseable(c: str | Column) -> Column:
    """True for time text that is present, not a null token, and does not parse."""
    s = _col(c)
    return ~is_missing_text(s) & parse_time(s).isNull()


def year_month(ts: str | Column) -> Column:
    """Calendar month ``YYYY-MM`` of a timestamp, in the session (UTC) zone."""
    return F.date_format(_col(ts), "yyyy-MM")


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Midnight of ``day`` and of the next day, as naive UTC datetimes."""
    start = dt.datetime.combine(day, dt.time())
    return start, start + dt.timedelta(days=1)


def as_date(value: str | dt.date | None) -> dt.date:
    """A date from ISO text or a date; ``None`` means today in UTC."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_datetime(value: str | dt.datetime) -> dt.datetime:
    """A naive UTC datetime from ISO text or a datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return as_datetime(dt.datetime.fromisoformat(value))
