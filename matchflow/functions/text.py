"""Text expressions: labels, capitalisation and HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def none_text(value: Column) -> Column:
    """The value as text, with null written as ``None``."""
    return F.coalesce(value.cast("string"), F.lit("None"))


def capitalize_first(value: Column) -> Column:
    """Upper-case the first character and leave the rest unchanged."""
    return F.concat(F.upper(F.substring(value, 1, 1)), F.substring(value, 2, 1 << 30))


def html_escape(value: Column) -> Column:
    """Escape ``&``, ``<``, ``>``, ``"`` and ``'`` so text cannot open markup or a script element."""
    escaped = F.replace(value, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(entity))
    return escaped
