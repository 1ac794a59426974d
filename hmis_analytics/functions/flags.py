"""Per-record quality flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hmis_analytics.functions.columns import as_column

LATE_AFTER_DAYS = 60



def is_late(days: Column | str = "days_since_period_end", after: int = LATE_AFTER_DAYS) -> Column:
    """More than ``after`` days after the period end; an unknown lag is not late."""
    return F.coalesce(as_column(days) > after, F.lit(False))


def is_explicit_zero(raw: Column | str = "raw_value") -> Column:
    """Exactly the text ``0``; never NULL."""
    return as_column(raw).eqNullSafe("0")


def is_missing(raw: Column | str = "raw_value") -> Column:
    """NULL, empty, or only U+0020 spaces."""
    raw = as_column(raw)
    return raw.isNull() | F.regexp_like(raw, F.lit(r"\A *\z"))
