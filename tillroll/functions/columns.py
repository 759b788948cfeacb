"""Scalar Column functions used by the reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnOrName, last: ColumnOrName, sep: str = " ") -> Column:
    """``first + sep + last`` with a NULL part read as ''.

    The separator always stays: a missing last name gives ``'Ben '`` and two
    missing parts give ``' '``.  (``concat_ws`` would drop the separator.)
    """
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(sep), F.coalesce(_col(last), F.lit("")))


def bands(c: ColumnOrName, thresholds: list[tuple[object, str]], default: str | None = None) -> Column:
    """Label by the first threshold the value is strictly above, checked in the
    given order; anything else (NULL included) gets ``default``."""
    col = _col(c)
    expr = None
    for threshold, label in thresholds:
        expr = (F.when(col > threshold, F.lit(label)) if expr is None
                else expr.when(col > threshold, F.lit(label)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def coalesce_default(c: ColumnOrName, default) -> Column:
    """Replace NULL with ``default``."""
    return F.coalesce(_col(c), F.lit(default))


def int_div(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Integer quotient truncated toward zero; NULL when either side is NULL or
    the denominator is 0.  Used for integer averages (``sum div count``)."""
    num, den = _col(numerator), _col(denominator)
    # num - num % den is an exact multiple of den, so the decimal quotient is
    # an exact integer at any magnitude (a double would lose digits past 2^53).
    exact = (num - num % den).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return F.when(den != 0, exact.cast("long"))


def percent_change(current: ColumnOrName, previous: ColumnOrName, digits: int = 1) -> Column:
    """``100 * (current - previous) / previous`` as a double rounded half away
    from zero; NULL when either side is NULL or ``previous`` is 0."""
    cur, prev = _col(current).cast("double"), _col(previous).cast("double")
    return F.round(F.try_divide((cur - prev) * 100.0, F.when(prev != 0, prev)), digits)


def month_start(d: ColumnOrName) -> Column:
    """First day of the calendar month, as a DATE (years stay apart)."""
    return F.trunc(_col(d), "month")


def month_number(d: ColumnOrName) -> Column:
    """Month number 1-12; the same month of all years merges."""
    return F.month(_col(d))


def month_name(d: ColumnOrName) -> Column:
    """Full English month name (``January`` ... ``December``)."""
    return F.date_format(_col(d), "MMMM")


def day_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(_col(end), _col(start))


def year_diff(start: ColumnOrName, as_of: ColumnOrName | _dt.date | None = None) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``as_of``.

    ``year(as_of) - year(start)``: one too high before the anniversary in
    ``as_of``'s year.  ``as_of`` defaults to the current date.
    """
    if as_of is None:
        end = F.current_date()
    elif isinstance(as_of, _dt.date):
        end = F.lit(as_of.isoformat()).cast("date")
    else:
        end = _col(as_of)
    return (F.year(end) - F.year(_col(start))).cast("int")


def seconds_since_epoch(ts: ColumnOrName) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-free timestamp, as a double.

    Computed from the calendar fields, so the session time zone plays no part.
    """
    c = _col(ts)
    whole = F.hour(c) * 3600 + F.minute(c) * 60
    fraction = F.extract(F.lit("SECOND"), c).cast("double")
    return F.unix_date(F.to_date(c)).cast("double") * 86400.0 + whole.cast("double") + fraction


def micros_since_epoch(ts: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, exact."""
    c = _col(ts)
    minutes = F.unix_date(F.to_date(c)).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
