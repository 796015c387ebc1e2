"""Shared helpers: texts in Arrow batches, hashed words and shingles, stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from issueflow.session import new_run_dir

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_texts(docs: DataFrame, texts: str | list[str], keep: list[str],
              compute: Callable[..., list[pa.Array]], schema: str) -> DataFrame:
    """Columns ``keep`` of every row, then the columns that ``compute`` makes of its texts.

    ``compute`` gets, for each text column, the texts of one Arrow batch, a
    null text as "", and returns one array for each column of ``schema``. Other
    columns of ``docs`` are not read, so their names cannot clash.
    """
    texts = [texts] if isinstance(texts, str) else texts
    names = [f"k{i}" for i in range(len(keep))]
    fields = T._parse_datatype_string(schema).fields
    made = [T.StructField(f"v{i}", f.dataType) for i, f in enumerate(fields)]
    source = docs.select(*[docs[c].alias(n) for c, n in zip(keep, names, strict=True)],
                         *[docs[c].alias(f"t{i}") for i, c in enumerate(texts)])
    out = T.StructType([T.StructField(n, source.schema[n].dataType) for n in names] + made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [[t or "" for t in batch.column(i).to_pylist()]
                    for i in range(len(names), batch.num_columns)]
            columns = [batch.column(i) for i in range(len(names))] + compute(*read)
            yield pa.RecordBatch.from_arrays(columns, names=out.fieldNames())

    return source.mapInArrow(run, out).toDF(*keep, *[f.name for f in fields])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage and computes the rows once: what is read afterwards does
    not depend on any executor, and the shuffle files behind it can go at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(CLEAN_SHUFFLES) if before is None else spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any range of them is a fair sample."""
    x = (x ^ (x >> _HALF)) * _FINISH
    x = (x ^ (x >> _HALF)) * _FINISH
    return x ^ (x >> _HALF)


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(text: str, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's n-word shingles.

    A text of fewer than n words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    h = hashed(words_of(text))
    if not len(h):
        return h
    n = min(n, len(h))
    total = np.zeros(len(h) - n + 1, np.uint64)
    for i in range(n):
        total = total * _MIX + h[i:len(h) - n + 1 + i]
    return np.unique(mixed(total + np.uint64(n)))
