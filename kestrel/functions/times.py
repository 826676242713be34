"""Local-time text to instants, independent of the session time zone.

Publication dates are entered as local text at a fixed offset (UTC+03:00):

* ``yyyy-MM-dd`` -- local midnight;
* ``yyyy-MM-dd HH:mm:ss`` -- that local time;
* ``yyyy-MM-dd HH:mm:ss+hhmm`` -- that time at the given offset.

Anything else (other separators, impossible dates, free text, null) is null.
Every branch parses text that carries an explicit offset, so the session time
zone never enters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET = "+0300"
_FORMAT = "yyyy-MM-dd HH:mm:ssZ"
_DATE = r"\A\d{4}-\d{2}-\d{2}\z"
_DATETIME = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_DATETIME_OFFSET = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _offset_seconds(offset: str) -> int:
    sign = -1 if offset.startswith("-") else 1
    digits = offset.lstrip("+-")
    return sign * (int(digits[:2]) * 3600 + int(digits[2:]) * 60)


def local_text_to_instant(text, offset: str = LOCAL_OFFSET) -> Column:
    """Instant (``timestamp``) of local date or time text; null when invalid."""
    c = _col(text)
    fmt = F.lit(_FORMAT)
    return (
        F.when(c.rlike(_DATE), F.try_to_timestamp(F.concat(c, F.lit(" 00:00:00" + offset)), fmt))
        .when(c.rlike(_DATETIME), F.try_to_timestamp(F.concat(c, F.lit(offset)), fmt))
        .when(c.rlike(_DATETIME_OFFSET), F.try_to_timestamp(c, fmt))
    )


def local_year(instant, offset: str = LOCAL_OFFSET) -> Column:
    """Calendar year of an instant at a fixed offset, whatever the session zone."""
    secs = F.unix_seconds(_col(instant)) + F.lit(_offset_seconds(offset))
    days = F.floor(secs / F.lit(86400)).cast("int")
    return F.year(F.date_from_unix_date(days))


def real_date(text) -> Column:
    """``date`` of ``yyyy-MM-dd`` text; null for other text and for days that don't exist."""
    c = _col(text)
    return F.when(c.rlike(_DATE), c.try_cast("date"))
