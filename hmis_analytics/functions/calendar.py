"""Monthly periods, update times and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hmis_analytics.functions.columns import as_column

# Four ASCII digits, then a month 01 to 12.
MONTH_PATTERN = r"\A[0-9]{4}(0[1-9]|1[0-2])\z"

# A zone-less time: date, T or one space, time of day, optional fraction.
UPDATE_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"



def is_exact_month(period: Column | str) -> Column:
    """True if the whole text is ``yyyyMM`` with a month 01 to 12."""
    return F.coalesce(as_column(period).rlike(MONTH_PATTERN), F.lit(False))


def period_start(period: Column | str) -> Column:
    """First day of the month named by the first six characters, else NULL."""
    head = F.substring(as_column(period), 1, 6)
    return F.when(
        head.rlike(MONTH_PATTERN),
        F.make_date(head.substr(1, 4).cast("int"), head.substr(5, 2).cast("int"), F.lit(1)),
    )


def period_end(start: Column | str) -> Column:
    return F.last_day(as_column(start))


def parse_update_time(text: Column | str) -> Column:
    """The text as a timestamp if it has the expected shape and is a real time."""
    text = as_column(text)
    return F.when(text.rlike(UPDATE_TIME_PATTERN), text.try_cast("timestamp"))


def parse_local_time(text: Column | str) -> Column:
    """The same time without a zone: its order and date don't depend on the session's zone."""
    text = as_column(text)
    return F.when(text.rlike(UPDATE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def year_month_label(start: Column | str) -> Column:
    return F.date_format(as_column(start), "yyyy-MM")


def quarter_label(start: Column | str) -> Column:
    start = as_column(start)
    return F.when(
        start.isNotNull(),
        F.concat(F.date_format(start, "yyyy"), F.lit("-Q"), F.quarter(start).cast("string")),
    )


def month_index(start: Column | str) -> Column:
    """Months since year 0, so that calendar neighbours differ by one."""
    start = as_column(start)
    return F.year(start) * 12 + F.month(start) - 1


def month_index_of_label(year_month: Column | str) -> Column:
    """The month index of a ``yyyy-MM`` label."""
    ym = as_column(year_month)
    return ym.substr(1, 4).cast("int") * 12 + ym.substr(6, 2).cast("int") - 1


def label_of_month_index(index: Column | str) -> Column:
    """The ``yyyy-MM`` label of a month index."""
    index = as_column(index)
    return year_month_label(F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1)))
