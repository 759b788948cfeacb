"""Column-level helpers.  Every function takes and returns ``Column`` objects and
stays inside Spark's built-in expressions, so plans keep whole-stage codegen."""

from tillroll.functions.columns import (
    bands,
    coalesce_default,
    day_diff,
    full_name,
    int_div,
    micros_since_epoch,
    month_name,
    month_number,
    month_start,
    percent_change,
    seconds_since_epoch,
    year_diff,
)

__all__ = [
    "bands", "coalesce_default", "day_diff", "full_name", "int_div", "micros_since_epoch",
    "month_name", "month_number", "month_start",
    "percent_change", "seconds_since_epoch", "year_diff",
]
