"""CSV exchange files: writing the exports and reading them back as text.

Spark's CSV defaults do not round-trip arbitrary text: they escape quotes
with a backslash, trim values on write and split quoted line breaks on read.
The options below make a written value read back byte-identical:
quotes are doubled, nothing is trimmed, empty text is written as ``""`` and
read back as empty text, and quoted line breaks stay inside their field.

Multi-line CSV files cannot be split between tasks, so large exports are
written as many part files and read in parallel one file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# A NUL character never appears as a whole field of an export, so it is used as
# the reader's null marker; empty text then stays empty text. Null markers of
# the data itself are handled after reading (see ``conform.null_tokens``).
_NO_NULL_MARKER = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NO_NULL_MARKER,
    "inferSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a CSV dataset with a header, replacing what was at ``path``.

    Numbers are written with Spark's text form (3.0 for a double). NULL is
    written as an unquoted empty field and empty text as ``""``. Returns the
    number of rows, counted while they are written.
    """
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return written.get["rows"]


def scan_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV file or folder of part files with a header, every column as text.

    ``schema`` (a DDL string) replaces the header-derived all-text schema.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
