"""Finding texts that are one edit apart, without comparing all with all.

Two texts are one edit apart if a single character inserted, removed or
replaced, or two neighbouring ones swapped, turns one into the other.  Then both
leave the same rest when the right character is taken out of each (or of one).
So every text is filed under itself and under each rest with one character
missing, and only texts filed together are compared.  At most a few characters
fit into each gap, which bounds how many different texts share a rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rest(text: Column, gap: Column) -> Column:
    """``text`` without its character at position ``gap`` (all of it for 0)."""
    return F.concat(F.substr(text, F.lit(1), gap - 1), F.substr(text, gap + 1))


def one_edit_pairs(texts: DataFrame, text: str, within: list[str]) -> DataFrame:
    """For every row of ``texts`` the rows one edit away, as structs ``a`` and ``b``.

    ``texts`` must be distinct in ``text`` and the ``within`` columns, which have
    to be equal and must not be NULL.  Each pair comes once in each direction.
    """
    gap = F.explode(F.sequence(F.lit(0), F.length(text)))
    filed = texts.select(*within, F.struct(*texts.columns).alias("row"), F.col(text).alias("text"), gap.alias("gap"))
    filed = filed.withColumn("under", F.xxhash64(rest(F.col("text"), F.col("gap"))))
    a, b = filed.alias("a"), filed.alias("b")
    gone = lambda side: F.substr(f"{side}.text", f"{side}.gap", F.lit(1))
    apart = F.abs(F.col("a.gap") - F.col("b.gap"))
    one_edit = ((F.col("a.gap") == 0) | (F.col("b.gap") == 0) | (apart == 0)
                | ((apart == 1) & (gone("a") == gone("b"))))
    same = F.lit(True)
    for column in ["under", *within]:
        same = same & (F.col(f"a.{column}") == F.col(f"b.{column}"))
    found = a.join(b, same & (F.col("a.text") != F.col("b.text")) & one_edit
                   & (rest(F.col("a.text"), F.col("a.gap")) == rest(F.col("b.text"), F.col("b.gap"))))
    return found.select(F.col("a.row").alias("a"), F.col("b.row").alias("b")).distinct()
