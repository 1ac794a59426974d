"""Column expressions: value parsing, calendar labels, quality flags.

All are built-in Spark expressions, so they stay inside whole-stage
codegen. Failing casts and parses use the ``try_*`` forms and give NULL
under ANSI mode instead of failing the job.
"""

from hmis_analytics.functions.values import (
    followup_flag,
    parse_boolean,
    parse_count,
    parse_number,
    typed_value,
)
from hmis_analytics.functions.calendar import (
    is_exact_month,
    month_index,
    parse_local_time,
    parse_update_time,
    period_end,
    period_start,
    quarter_label,
    year_month_label,
)
from hmis_analytics.functions.flags import is_explicit_zero, is_late, is_missing
from hmis_analytics.functions.numeric import exact, mean_of_tenths, percent

__all__ = [
    "followup_flag",
    "parse_boolean",
    "parse_count",
    "parse_number",
    "typed_value",
    "is_exact_month",
    "month_index",
    "parse_local_time",
    "parse_update_time",
    "period_end",
    "period_start",
    "quarter_label",
    "year_month_label",
    "is_explicit_zero",
    "is_late",
    "is_missing",
    "percent",
    "mean_of_tenths",
    "exact",
]
