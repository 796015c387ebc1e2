"""Conforming exported text before it is loaded into tables.

Three steps, each a plain DataFrame transformation:

* ``drop_excluded_columns`` removes the personal and noisy columns;
* ``null_tokens`` turns empty fields and null marker words into NULL;
* ``infer_column_types`` profiles every column in one aggregation and
  ``apply_column_types`` casts each to BIGINT, DOUBLE or keeps it as text.

The profile is one ``agg`` over the whole input: every task computes partial
counts for all columns at once and only a single row of counters reaches the
driver, whatever the size of the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns removed before loading: people's names, a noisy priority and free text.
EXCLUDED_COLUMNS = ("assignee", "reporter", "priority", "description")

# Whole-field values read as NULL on load (the common CSV null markers), matched
# exactly and case-sensitively, without trimming.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Text that a bulk copy into the database reads as NULL; applied after typing.
COPY_NULL_TEXT = "\\N"

# Column types of a loaded table, named as the target database names them.
BIGINT = "bigint"
DOUBLE = "double precision"
TEXT = "text"

SPARK_TYPE = {BIGINT: "bigint", DOUBLE: "double", TEXT: "string"}

# An integer: optional sign, then digits (leading zeros allowed).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), then an optional exponent. Words such as inf, 1d or 0x1p3 are not.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def drop_excluded_columns(df: DataFrame, excluded=EXCLUDED_COLUMNS) -> DataFrame:
    """``df`` without the columns whose names equal one of ``excluded``.

    Names compare case-sensitively (``Priority`` stays) and a missing name is
    no error. The remaining columns keep their order.
    """
    drop = set(excluded)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def null_tokens(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Every string value equal to one of ``tokens`` replaced by NULL.

    Applies to every string column, also keys; the match is on the whole value.
    """
    listed = [F.lit(t) for t in tokens]
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.simpleString() == "string":
            c = F.when(~c.isin(*listed), c)
        out.append(c.alias(field.name))
    return df.select(*out)


@dataclass(frozen=True)
class ColumnType:
    """The chosen type of one column: 1-based position, name and type name."""

    position: int
    name: str
    data_type: str


def _profile_exprs(i: int, field) -> list[Column]:
    c = F.col(f"`{field.name}`")
    kind = field.dataType.simpleString()
    if kind in ("bigint", "int", "smallint", "tinyint"):
        not_int = F.lit(0)
        not_dec = F.lit(0)
    elif kind in ("double", "float") or kind.startswith("decimal"):
        not_int = F.count_if(c.isNotNull())
        not_dec = F.lit(0)
    elif kind == "string":
        # try_cast gives NULL beyond 64 bits, so such integers do not count.
        is_int = c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()
        not_int = F.count_if(c.isNotNull() & ~is_int)
        not_dec = F.count_if(c.isNotNull() & ~c.rlike(DECIMAL_PATTERN))
    else:
        not_int = F.count_if(c.isNotNull())
        not_dec = F.count_if(c.isNotNull())
    return [
        F.count_if(c.isNull()).alias(f"n{i}"),
        not_int.alias(f"i{i}"),
        not_dec.alias(f"d{i}"),
    ]


def infer_column_types(df: DataFrame) -> list[ColumnType]:
    """The type of each column of ``df``, chosen from its values.

    * ``bigint``: no NULL, and every value is an integer within 64 bits;
    * ``double precision``: every non-NULL value is a decimal number, which
      includes integers with a NULL among them and an all-NULL column;
    * ``text``: everything else, including booleans and dates.

    A frame without rows types every column as text. Numeric input columns
    are widened the same way without looking at text patterns.
    """
    fields = df.schema.fields
    exprs = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(fields):
        exprs += _profile_exprs(i, field)
    stats = df.agg(*exprs).first()
    rows = stats["rows"]
    chosen = []
    for i, field in enumerate(fields):
        if rows == 0:
            kind = TEXT
        elif stats[f"n{i}"] == 0 and stats[f"i{i}"] == 0:
            kind = BIGINT
        elif stats[f"d{i}"] == 0:
            kind = DOUBLE
        else:
            kind = TEXT
        chosen.append(ColumnType(i + 1, field.name, kind))
    return chosen


def apply_column_types(df: DataFrame, types: list[ColumnType]) -> DataFrame:
    """Cast each column to its chosen type; in text columns ``\\N`` becomes NULL."""
    out = []
    for t in types:
        c = F.col(f"`{t.name}`")
        if t.data_type == TEXT:
            c = F.when(c.cast("string") != F.lit(COPY_NULL_TEXT), c.cast("string"))
        else:
            c = c.cast(SPARK_TYPE[t.data_type])
        out.append(c.alias(t.name))
    return df.select(*out)


def conform(df: DataFrame, excluded=EXCLUDED_COLUMNS, tokens=NULL_TOKENS,
            types: list[ColumnType] | None = None) -> tuple[DataFrame, list[ColumnType]]:
    """Drop, null and type ``df`` as the load does; returns (frame, types).

    Pass ``types`` to skip the profiling pass over the data.
    """
    text = null_tokens(drop_excluded_columns(df, excluded), tokens)
    if types is None:
        types = infer_column_types(text)
    return apply_column_types(text, types), types
