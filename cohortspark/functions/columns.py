"""Column expressions for raw source values.

Source dates arrive as text. A date is valid only when the text is exactly
``yyyy-MM-dd`` and names a real calendar day; anything else is treated as
missing. Codes compare as exact text, so case and padding differences count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "<missing>"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_date(c: str | Column) -> Column:
    """Parse text that is exactly ``yyyy-MM-dd`` and names a real day; else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date"))


def exact_in(c: str | Column, values: Iterable) -> Column:
    """True when the value is one of ``values`` (exact match); false for null."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def as_text(c: str | Column) -> Column:
    """The value in its usual text form (null stays null)."""
    return _col(c).cast("string")


def display_value(c: str | Column) -> Column:
    """The value as text for an issue report, ``<missing>`` when null."""
    return F.coalesce(as_text(c), F.lit(MISSING_TEXT))
