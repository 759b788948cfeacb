"""CSV with a header row, as analysts exchange it.

Reading turns the usual "no value" texts into NULL.  Writing quotes values
that hold commas, quotes or line breaks and doubles embedded quotes, so text
survives a round trip unchanged; texts with line breaks need ``multi_line``.
Output is a folder of part files written in parallel.  CSV has one spelling
for an empty field, so an empty text reads back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import MISSING_TEXTS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_texts: list[str] = MISSING_TEXTS, multi_line: bool = False) -> DataFrame:
    """Read CSV files with a header.  ``null_texts`` become NULL in every column.

    Without a schema every column is read as text.  With one, the texts are
    read first and cast after the missing ones are gone, so ``NA`` in a numeric
    column is a NULL; any other text that does not fit its type is an error.
    ``multi_line`` allows quoted line breaks but reads each file in one task.
    """
    reader = spark.read.options(**_COMMON).option("multiLine", str(multi_line).lower()).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
    df = reader.csv(path)
    kinds = {f.name: f.dataType for f in (schema or df.schema).fields}
    present = lambda c: F.when(~F.col(c).isin(null_texts), F.col(c)) if null_texts else F.col(c)
    return df.select(*[present(c).cast(kinds[c]).alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output.

    ``rows_per_file`` keeps files small enough for one task to read back, as
    files with quoted line breaks cannot be split.
    """
    (df.write.mode("overwrite").options(**_COMMON)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""').option("maxRecordsPerFile", rows_per_file)
     .csv(path))
