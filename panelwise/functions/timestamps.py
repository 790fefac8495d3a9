"""Submission time parsing and academic-year periods, as Column expressions.

Submission times arrive as text in several shapes. Only ISO-8601 is accepted:
``YYYY-MM-DD`` optionally followed by ``T`` or a space, ``hh:mm[:ss[.fraction]]``
and an optional ``Z`` or ``+hh:mm``/``-hh:mm`` offset. No offset means UTC; a bare
date is midnight UTC. Anything else (``dd/mm/yyyy``, empty text) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"
)
#: The shape most records have: with seconds and an offset, so that it is read as it is.
COMPLETE_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})$"
DEPLOYMENT_TZ = "Europe/London"


WHITESPACE = " \t\n\r\f\u000b"


def parse_instant(raw: Column | str) -> Column:
    """ISO-8601 text to a timestamp (an instant), null when the text is not ISO.

    One regular-expression test validates the shape; the text is then given an
    explicit zone (bare dates become midnight UTC, texts without an offset get
    'Z', missing seconds become ':00') and cast, so the result never depends
    on the session time zone. Impossible dates and times give null. Texts that
    have all this already skip these steps, which take longer than the cast.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    text = F.btrim(raw, F.lit(WHITESPACE))
    after_minutes = F.substring(text, 17, 64)
    seconds = F.when(F.length(text) <= 10, "T00:00:00Z").when(after_minutes.startswith(":"), "").otherwise(":00")
    zone = F.when((F.length(text) <= 10) | after_minutes.rlike("[Z+-]"), "").otherwise("Z")
    zoned = F.concat(F.substring(text, 1, 16), seconds, after_minutes, zone)
    return F.when(raw.rlike(COMPLETE_INSTANT), raw).when(text.rlike(ISO_INSTANT), zoned).try_cast("timestamp")


def local_wall_clock(ts: Column | str, tz: str = DEPLOYMENT_TZ) -> Column:
    """The wall-clock time of an instant in ``tz``, as a timestamp without time zone.

    Independent of the session time zone: the instant is first rendered in the
    session zone and then converted from that zone to ``tz``.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz"))


def academic_period(ts: Column | str, tz: str = DEPLOYMENT_TZ, cutoff_month: int = 9, cutoff_day: int = 1) -> Column:
    """``'Y-(Y+1)'`` when the local date is on or after the cutoff in year Y, else ``'(Y-1)-Y'``.

    Null when the instant is null. The local date is moved back so that the cutoff falls on 1 January;
    it comes from days since 1970, so the session zone plays no part.
    """
    days = F.floor(F.unix_seconds(F.from_utc_timestamp(ts, tz)) / 86400).cast("int")
    moved = F.add_months(F.date_from_unix_date(days - (cutoff_day - 1)), 1 - cutoff_month)
    start = F.year(moved)
    return F.concat(start.cast("string"), F.lit("-"), (start + 1).cast("string"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(local_wall_clock(ts, "UTC"))
