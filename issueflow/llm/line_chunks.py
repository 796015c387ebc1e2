"""Passages that repeat across documents, found as runs of short word groups and cut out.

A word group, a line here, ends after a word of up to three characters, in any
script that puts white space between words. As nothing else counts, a passage is
taken apart in the same way wherever it stands, whatever is before it. Each line
is hashed once, and a hash of ``LENGTH`` line hashes rolls over the text. Where it
is the smallest of three neighbours is a boundary, and a run of ``LENGTH`` lines
starts there. So what is before a passage does not shift its boundaries, and the
runs overlap and cover it nearly to its ends. Runs of equal hash are candidates,
and only those that are equal byte for byte count as repeated. The document with the
smallest id keeps a run, all others lose it. A text that an earlier document has as a whole
is cut as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm.texts import stored

GROUP = r"\s*+(?:\S{4,}+\s*+)*+\S{0,3}+\s*+"
#: Groups in a run. Each has a word at least, and shorter runs say too little.
LENGTH = 8
#: Stands for the start of a run that is the whole text.
WHOLE = -1


def _once(docs: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that comes out of an explode, or Spark would compute it again for each later use."""
    return docs.withColumn(name, F.explode(F.array(value)))


def _groups(docs: DataFrame) -> DataFrame:
    """Adds ``_groups``, the word groups of ``_text``, which joined give the text again, and their ``_hashes``.

    White space at the end of a group belongs to what comes after it, and is not hashed.
    """
    split = _once(docs, "_groups", F.regexp_extract_all(F.col("_text"), F.lit(GROUP), F.lit(0)))
    return _once(split, "_hashes", F.transform("_groups", lambda g: F.xxhash64(F.rtrim(g))))


def _rolled(start: Column) -> Column:
    """The hash of the run from a start on."""
    return F.xxhash64(F.slice("_hashes", start + 1, F.lit(LENGTH)))


def _runs(docs: DataFrame) -> DataFrame:
    """(_id, start, hash): the runs from each boundary on, and the text as a whole."""
    split = _groups(docs.where("_id is not null and trim(_text) != ''"))
    last = F.size("_hashes") - LENGTH  # not of the groups, which then need not be kept any longer
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    rolled = _once(split, "_rolled", F.transform(starts, _rolled))

    def run(h: Column, i: Column) -> Column:
        """The run from start i on, if its hash is the smallest of any three neighbours; the text's ends have none."""
        below = [F.coalesce(h <= F.get("_rolled", i + k), F.lit(True)) for k in (-2, -1, 1, 2)]
        smallest = (below[1] & (below[0] | below[2])) | (below[2] & below[3])
        return F.when(smallest, F.struct(i.alias("start"), h.alias("hash")))

    whole = F.struct(F.lit(WHOLE).alias("start"), F.xxhash64("_text").alias("hash"))
    runs = F.concat(F.array(whole), F.array_compact(F.transform("_rolled", run)))
    return rolled.select("_id", F.explode(runs).alias("r")).select("_id", "r.*")


def _own(column: str) -> Column:
    """Those of the listed runs that this row's text has: rows that share an id may differ in their texts."""
    return F.filter(column, lambda c: c["hash"] == F.when(c["start"] == WHOLE, F.xxhash64("_text")).otherwise(_rolled(c["start"])))


def _listed(runs: DataFrame, name: str) -> DataFrame:
    """(_id, name): the runs (start, hash) of each document, in the order of the text."""
    return runs.groupBy("_id").agg(F.array_sort(F.collect_set(F.struct("start", "hash"))).alias(name))


def _passages(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """(_id, start, hash, passage): the runs with their groups, or the whole text, as they stand in ``docs``."""
    split = _groups(docs.join(_listed(runs, "_runs"), "_id"))

    def passage(c: Column) -> Column:
        groups = F.transform(F.slice("_groups", c["start"] + 1, F.lit(LENGTH)), lambda g: F.rtrim(g))
        return F.struct(c["start"].alias("start"), c["hash"].alias("hash"),
                        F.when(c["start"] == WHOLE, F.array("_text")).otherwise(groups).alias("passage"))

    return split.select("_id", F.explode(F.transform(_own("_runs"), passage)).alias("r")).select("_id", "r.*")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(_id, _cut): for each document, the runs (start, hash) that one with a smaller id has too.

    Hashes only choose what is compared. Texts are read again for the runs
    whose hash two documents share, and these are compared by their bytes.
    """
    runs = stored(_runs(docs), "runs")  # read twice, and dearer to find than to store
    shared = runs.groupBy("hash").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last")).where("_first < _last")
    candidates = stored(runs.join(shared, "hash", "left_semi"), "runs-to-compare")
    compared = stored(_passages(docs, candidates).groupBy("hash").agg(
        F.min("_id").alias("_owner"), (F.min("passage") == F.max("passage")).alias("_equal")), "compared-hashes")
    columns = ["_id", "start", "hash"]
    repeated = candidates.join(compared.where("_equal"), "hash").where("_id > _owner").select(columns)
    mixed = compared.where("not _equal").select("hash")
    if mixed.limit(1).count():  # different passages have one hash, so each looks for its own equals
        passages = _passages(docs, candidates.join(mixed, "hash", "left_semi"))
        owners = passages.groupBy("hash", "passage").agg(F.min("_id").alias("_owner"))
        repeated = repeated.unionByName(passages.join(owners, ["hash", "passage"]).where("_id > _owner").select(columns))
    return stored(_listed(repeated, "_cut"), "runs-to-cut")


def remove_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, the text without repeated passages, and n_removed.

    ``n_removed`` counts the passages cut out of a text. The document with the
    smallest id keeps a passage, also where it has it more than once. Null and
    blank texts, and rows without an id, stay as they are. Rows with a repeated
    id are one document.
    """
    named = docs.select(F.struct("*").alias("_row"), F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    joined = named.join(repeated_runs(named.select("_id", "_text")), "_id", "left")
    # only texts with something to cut are taken apart again
    touched = _groups(joined.withColumn("_text", F.when(F.col("_cut").isNotNull(), F.col("_text"))))
    touched = touched.withColumn("_starts", F.explode(F.array(F.transform(_own("_cut"), lambda c: c["start"]))))
    count = F.size("_starts")

    def kept(i: Column) -> Column:
        """What stands between the run before number i and run i."""
        start = F.when(i == 0, F.lit(0)).otherwise(F.get("_starts", i - 1) + LENGTH)
        end = F.when(i == count, F.size("_groups")).otherwise(F.get("_starts", i))
        return F.array_join(F.slice("_groups", start + 1, F.greatest(end - start, F.lit(0))), "")

    whole = F.get("_starts", F.lit(0)) == WHOLE
    apart = F.filter("_starts", lambda s, i: (i == 0) | (s > F.get("_starts", i - 1) + LENGTH))
    cut = F.coalesce(count > 0, F.lit(False))
    new_text = F.when(~cut, F.col(f"_row.{text}")).when(whole, F.lit("")).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(0), count), kept), ""))
    removed = F.when(cut, F.when(whole, 1).otherwise(F.size(apart))).otherwise(0)
    columns = [new_text.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns if c != "n_removed"]
    return touched.select(*columns, removed.alias("n_removed"))
