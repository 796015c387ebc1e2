"""Validation reports: frequencies, counts and shapes, returned as DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str, limit: int | None = None,
                 keep_nulls: bool = False, count_name: str = "count") -> DataFrame:
    """Frequency of each value of ``col``, numbered by ``rank``.

    Rows are ordered by count descending, then value ascending (code point
    order) with NULL last, so ties are broken the same way on every run.
    With ``keep_nulls`` NULL forms a group of its own; otherwise it is left
    out. The grouping runs as partial and final aggregation; only the groups,
    whose number is the number of distinct values, reach the ranking step.
    """
    source = df if keep_nulls else df.where(F.col(col).isNotNull())
    counts = source.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(col).asc_nulls_last()]
    if limit is not None:
        counts = counts.orderBy(*order).limit(limit)
    rank = F.row_number().over(Window.orderBy(*order))
    return counts.select(rank.alias("rank"), col, count_name)


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name",
               count_col: str = "row_count") -> DataFrame:
    """Row count of each named DataFrame, one row per name."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_col)).select(
            F.lit(name).alias(name_col), F.col(count_col))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def shapes(tables: dict[str, DataFrame], name_col: str = "name") -> DataFrame:
    """Rows and columns of each named DataFrame: (name, rows, columns)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias(name_col), F.col("rows"),
            F.lit(len(df.columns)).cast("bigint").alias("columns"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
