"""Benchmark items that occur in documents.

Test items are short and documents may be very long, so similarity says little:
what counts is the share of an item's word shingles that a document contains.
Of each item only the smallest shingle hashes are looked up in the documents.
How many depends on the size class of the item: one more than an item of that
class may lack. A document that contains enough of an item then has at least
one of them, so none is missed. The items found are compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm.texts import stored

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8


def words(text: Column) -> Column:
    """Words between ASCII white space, in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+", -1), lambda w: w != "")


def _starts(n: int | Column) -> Column:
    """Where the n-word shingles of column ``words`` start; none if it has fewer words."""
    last = F.size("words") - n
    return F.when(last >= 0, F.sequence(F.lit(0), last))


def _hash(n: int | Column, longest: int) -> Column:
    """The hash of the n words from place ``i`` on, at most ``longest``; NULLs don't change a hash."""
    at = [F.get("words", F.col("i") + k) for k in range(longest)]
    return F.xxhash64(*[F.when(F.lit(k) < n, w) if isinstance(n, Column) else w for k, w in enumerate(at)])


def _hashed(texts: DataFrame, carry: str, sizes: list[int]) -> DataFrame:
    """(carry, h): the hashes of all shingles of ``sizes`` words."""
    places = texts.select(carry, "words", F.explode(_starts(min(sizes))).alias("i"))
    if len(sizes) == 1:
        return places.select(carry, _hash(sizes[0], sizes[0]).alias("h"))
    whole = [F.when(F.col("i") + n <= F.size("words"), _hash(n, n)) for n in sizes]
    # hashes first and rows after, or each row would carry all words of its text
    return places.select(carry, F.array(*whole).alias("each")).select(carry, F.explode("each").alias("h")).where("h is not null")


def _shingles(n: int | Column) -> Column:
    each = F.transform(_starts(n), lambda i: F.array_join(F.slice("words", i + 1, n), " "))
    return F.coalesce(F.array_distinct(each), F.array().cast("array<string>"))


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                    text: str = "text", n: int = SHINGLE_WORDS, least: float = LEAST_CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, item_shingles, containment) where a document contains enough of an item.

    ``containment`` is the share of the item's distinct n-word shingles that the
    document has, ``least`` or more. An item of fewer words is one shingle as a
    whole; one without words is never reported. Null texts count as empty, rows
    without an id are left out, and repeated rows are reported once. Empty
    tables give no rows. Other columns are ignored.
    """
    length = F.least(F.size("words"), F.lit(n))
    known = items.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).alias("_item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"))
    sizes = sorted(r[0] for r in known.select(length).distinct().collect()) or [n]  # n numbers at most
    hashes = known.select("_item", "words", F.explode(_starts(length)).alias("i")).select("_item", _hash(length, n).alias("h"))
    sketch = hashes.groupBy("_item").agg(F.array_sort(F.collect_set("h")).alias("all"))
    largest_of_class = F.pow(2, F.floor(F.log2(F.size("all"))) + 1) - 1
    kept = F.floor(largest_of_class * (1 - least) + 1e-9).cast("int") + 1
    sketch = stored(sketch.select("_item", F.explode(F.slice("all", F.lit(1), kept)).alias("h")), "benchmark-sketches")
    found = _hashed(texts.select("_doc", words(F.col("_text")).alias("words")), "_doc", sizes).join(
        sketch, "h").select("_doc", "_item").distinct()
    found = stored(found, "benchmark-candidates")
    wanted = known.select("_item", _shingles(length).alias("wanted"), (F.size("words") < n).alias("short"))
    pairs = found.join(wanted, "_item").groupBy("_doc").agg(
        F.collect_set(F.struct("_item", "wanted", "short")).alias("wanted"))
    spaced = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    whole = F.contains(spaced, F.concat(F.lit(" "), F.get("w.wanted", F.lit(0)), F.lit(" ")))
    compared = texts.join(pairs, "_doc").select("_doc", "wanted", words(F.col("_text")).alias("words")).select(
        "_doc", "words", _shingles(n).alias("own"), F.explode("wanted").alias("w")).select(
        "_doc", F.col("w._item").alias("_item"), F.size("w.wanted").alias("item_shingles"),
        F.when(F.col("w.short"), whole.cast("double")).otherwise(
            F.size(F.array_intersect("own", "w.wanted")) / F.size("w.wanted")).alias("containment"))
    return compared.where(F.col("containment") >= least).distinct().toDF(
        doc_id, item_id, "item_shingles", "containment")
