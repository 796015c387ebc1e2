"""Secrets in a corpus, and which of them belong to one owner.

Example credentials are copied from text to text; a live one is seen with one
owner. So the digests of all candidates are counted over the whole corpus by
distinct repositories and owners. What looks like a key but fits none of the
known forms is reported only if it is owner-specific.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm import spans
from issueflow.llm.spans import Kind

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")


def assigned_value(match: Column) -> Column:
    """The value that an assignment gives to a secret's name."""
    return F.regexp_extract(match, ASSIGNED, 2)


def _mixed_key(value: Column) -> Column:
    return F.regexp_like(value, F.lit("[0-9]")) & F.regexp_like(value, F.lit("[A-Z]")) \
        & F.regexp_like(value, F.lit("[a-z]"))


#: ``other`` is the form added by ownership: a long run of letters of both cases and digits.
KINDS = [
    Kind("assign", ASSIGNED, lambda v: F.char_length(assigned_value(v)) >= 12, ("=", ":")),
    Kind("access", r"AKIA[A-Z0-9]+", lambda v: F.char_length(v) >= 18, ("AKIA",)),
    Kind("hex", r"[0-9a-f]{16,}"),
    Kind("other", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}", _mixed_key),
]
BASE = 3


def ownership(candidates: DataFrame, repository: str, owner: str) -> DataFrame:
    """(digest, repositories, owners): in how many distinct ones each candidate occurs."""
    seen = candidates.select("digest", repository, owner).distinct()
    return seen.groupBy("digest").agg(F.count_distinct(repository).alias("repositories"),
                                      F.count_distinct(owner).alias("owners"))


def find_secrets(docs: DataFrame, repository: str, owner: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Secrets of every whole text, with those that belong to one owner told apart.

    Returns doc_id; n_assign, n_access, n_hex; base_sha256, a digest of the
    spans of these kinds; spans, which also has those of kind ``other``;
    n_owned and n_shared, how many of all spans hold a value seen with one owner
    and with several; and repositories, for each span in turn in how many its
    value occurs, so that a key copied around by one owner shows. A null text
    counts as empty and has none; a null owner or repository counts as none.
    Repeated rows get a row each, an empty table gives none, and further columns
    are ignored, whatever their names.
    """
    source = docs.select(F.col(doc_id).alias("_id"), F.col(repository).alias("_repository"),
                         F.col(owner).alias("_owner"), F.col(text).alias("_body"))
    value = F.when(F.col("kind") == 0, assigned_value(F.col("value"))).otherwise(F.col("value"))
    found = spans.find(source, "_body", ["_id", "_repository", "_owner"], KINDS).withColumn(
        "digest", F.sha2(value, 256)).drop("value")
    owners = ownership(found.where("kind is not null"), "_repository", "_owner")
    # a text without candidates has no digest to look up; its row number deals it to a task instead
    known = found.withColumn("digest", F.coalesce("digest", F.col("row").cast("string"))).join(owners, "digest", "left")
    kind = F.when((F.col("kind") < BASE) | (F.col("owners") <= 1), F.col("kind"))
    known = known.withColumn("kind", kind)
    names = [k.name for k in KINDS]
    copies = F.collect_list(F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end", "repositories")))
    out = spans.summary(known, names, BASE, ["_id"], {
        "n_owned": F.count_if(F.col("kind").isNotNull() & (F.col("owners") <= 1)),
        "n_shared": F.count_if(F.col("kind").isNotNull() & (F.col("owners") > 1)),
        "repositories": F.array_join(F.transform(F.array_sort(copies), lambda c: c["repositories"].cast("string")), ",")})
    return out.withColumnRenamed("_id", doc_id)
