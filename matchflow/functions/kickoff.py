"""Parsing of provider kickoff text into UTC times.

Accepted forms: ``YYYY-MM-DD HH:MM:SS`` (UTC) and ISO 8601 date-times in extended
(``2025-06-13T19:00:00``) or basic (``20250613T190000``) form, with an optional fraction and an
optional ``Z`` or ``+HH:MM`` offset after the time; an ISO date alone means midnight. Everything else
is null, also surrounding white space, a leap second and an offset with more than 59 minutes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 year, 2 month, 3 day, 4 hour, 5 minute, 6 second, 7 fraction, 8 offset.
_OFFSET = r"(Z|[+-]\d{2}:[0-5]\d)?"
_PLAIN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)()()\z"
_EXTENDED = rf"^(\d{{4}})-(\d{{2}})-(\d{{2}})(?:T(\d{{2}}):(\d{{2}})(?::([0-5]\d)(?:[.,](\d+))?)?{_OFFSET})?\z"
_BASIC = rf"^(\d{{4}})(\d{{2}})(\d{{2}})(?:T(\d{{2}})(\d{{2}})(?:([0-5]\d)(?:[.,](\d+))?)?{_OFFSET})?\z"


def _part(text: Column, index: int) -> Column:
    return F.coalesce(
        F.when(text.rlike(_PLAIN), F.regexp_extract(text, _PLAIN, index)),
        F.when(text.rlike(_EXTENDED), F.regexp_extract(text, _EXTENDED, index)),
        F.when(text.rlike(_BASIC), F.regexp_extract(text, _BASIC, index)),
    )


def _int(text: Column, default: int | None = None) -> Column:
    value = F.nullif(text, F.lit("")).try_cast("int")
    return value if default is None else F.coalesce(value, F.lit(default))


def parse_kickoff(text: Column) -> Column:
    """The kickoff as ``timestamp_ntz`` holding UTC wall time, or null when the text is not accepted."""
    year, month, day = _int(_part(text, 1)), _int(_part(text, 2)), _int(_part(text, 3))
    hour, minute, second = _int(_part(text, 4), 0), _int(_part(text, 5), 0), _int(_part(text, 6), 0)
    fraction = F.rpad(F.substring(F.coalesce(_part(text, 7), F.lit("")), 1, 6), 6, "0").try_cast("int")
    seconds = (second + fraction / F.lit(1_000_000)).cast("decimal(16,6)")
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    offset = F.coalesce(_part(text, 8), F.lit(""))
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        offset.rlike(r"^[+-]\d{2}:\d{2}$"),
        sign * (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int")),
    ).otherwise(F.lit(0))
    valid_offset = offset_minutes.between(-18 * 60, 18 * 60)
    shifted = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
    return F.when(text.isNotNull() & valid_offset, shifted)
