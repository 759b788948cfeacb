"""Cleaning of the raw retail export: missing values, duplicates, types, names.

The steps run in a fixed order, because the order changes the result:

1. drop every row with a missing value in any column;
2. drop the contact, calendar-text and status columns;
3. keep one row of each set of duplicates, numbers compared as numbers
   (``'7'`` equals ``'7.0'``) and everything else as exact text;
4. cast the id-like numbers to bigint (truncating toward zero), the amounts to
   double and the date text to a timestamp; a kept value that does not parse
   stops the job (ANSI casts);
5. rename the amount columns.

All of it is one lazy chain with a single shuffle (the de-duplication).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts that mean "no value" in the raw export, compared exactly (case and
# spaces count); NULL is missing too.
MISSING_TEXTS = ["", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "null", "NULL", "None", "<NA>", "#N/A", "#NA"]

# Columns removed after incomplete rows are dropped.
DROPPED_COLUMNS = ["Email", "Phone", "Address", "Year", "Month", "Time", "Order_Status"]

# Whole-number columns (stored as text, sometimes written '123.0').
WHOLE_NUMBER_COLUMNS = ["Transaction_ID", "Customer_ID", "Zipcode", "Age", "Total_Purchases"]

# Money columns with two decimals.
AMOUNT_COLUMNS = ["Amount", "Total_Amount"]

# Final names of renamed columns.
RENAMES = {"Amount": "Unit_Price", "Total_Amount": "Sales"}

DATE_COLUMN = "Date"
DATE_FORMAT = "M/d/yyyy"

# Exact numeric type used to compare number texts before the final casts.
_NUMBER = "decimal(38,18)"

# Label columns whose distinct values feed charts.
LABEL_COLUMNS = ["Income", "Country", "Customer_Segment", "Gender"]


def is_missing(c: Column | str, texts: list[str] = MISSING_TEXTS) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | col.isin(texts)


def any_missing(df: DataFrame, columns: list[str] | None = None, texts: list[str] = MISSING_TEXTS) -> Column:
    cols = columns or df.columns
    return reduce(lambda a, b: a | b, [is_missing(c, texts) for c in cols], F.lit(False))


def whole_number(c: Column | str) -> Column:
    """A text of 1 to 18 digits, with or without a zero fraction, as a bigint; NULL for any other text."""
    return F.nullif(F.regexp_extract(c, r"^([0-9]{1,18})(?:\.0+)?\z", 1), F.lit("")).cast("bigint")


def well_formed(c: str) -> Column:
    """Whether the text of raw column ``c`` can be read as the column's type."""
    if c in WHOLE_NUMBER_COLUMNS + AMOUNT_COLUMNS:
        return F.col(c).rlike(r"^-?[0-9]{1,18}(\.[0-9]+)?\z")
    if c == DATE_COLUMN:
        shape = F.col(c).rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z") & ~F.col(c).endswith("/0000")
        return shape & F.try_to_timestamp(F.col(c), F.lit(DATE_FORMAT)).isNotNull()
    return F.lit(True)


def drop_incomplete(df: DataFrame, columns: list[str] | None = None,
                    texts: list[str] = MISSING_TEXTS) -> DataFrame:
    """Step 1: keep rows with no missing value in ``columns`` (default: all)."""
    return df.where(~any_missing(df, columns, texts))


def drop_columns(df: DataFrame, columns: list[str] = DROPPED_COLUMNS) -> DataFrame:
    """Step 2.  Unknown names are an error (``drop`` alone would ignore them)."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"columns not in the table: {unknown}")
    return df.drop(*columns)


def comparable(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Number texts as exact decimals, so equal numbers compare equal."""
    return df.select(*[F.col(c).cast(_NUMBER).alias(c) if c in numeric else F.col(c) for c in df.columns])


def deduplicate(df: DataFrame, numeric: list[str] = WHOLE_NUMBER_COLUMNS + AMOUNT_COLUMNS) -> DataFrame:
    """Step 3: one row per set of duplicates (numbers parsed to exact decimals)."""
    return comparable(df, numeric).distinct()


def cast_types(df: DataFrame, whole_numbers: list[str] = WHOLE_NUMBER_COLUMNS, amounts: list[str] = AMOUNT_COLUMNS,
               dates: dict[str, str] = {DATE_COLUMN: DATE_FORMAT}) -> DataFrame:
    """Step 4 on a de-duplicated frame (numbers already exact decimals).  ``dates`` maps columns to formats."""
    out = []
    for c in df.columns:
        if c in whole_numbers:
            out.append(F.col(c).cast("bigint").alias(c))
        elif c in amounts:
            out.append(F.col(c).cast("double").alias(c))
        elif c in dates:
            out.append(F.to_timestamp_ntz(F.col(c), F.lit(dates[c])).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def rename(df: DataFrame, mapping: dict[str, str] = RENAMES) -> DataFrame:
    """Step 5."""
    return df.withColumnsRenamed(mapping)


def complete_rows(raw: DataFrame, dropped: list[str] = DROPPED_COLUMNS) -> DataFrame:
    """Steps 1 and 2: the rows and columns that de-duplication looks at."""
    return drop_columns(drop_incomplete(raw), dropped)


def clean(raw: DataFrame, dropped: list[str] = DROPPED_COLUMNS, whole_numbers: list[str] = WHOLE_NUMBER_COLUMNS,
          amounts: list[str] = AMOUNT_COLUMNS, dates: dict[str, str] = {DATE_COLUMN: DATE_FORMAT},
          renames: dict[str, str] = RENAMES) -> DataFrame:
    """All five steps, in order.  The columns are those of the retail export unless given."""
    rows = deduplicate(complete_rows(raw, dropped), whole_numbers + amounts)
    return rename(cast_types(rows, whole_numbers, amounts, dates), renames)
