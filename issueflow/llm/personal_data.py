"""Personal data in texts: known forms, and identifiers found by the words before them.

Addresses, numbers and cards of known forms serve as seeds. The word before a
seed is a pattern. A pattern is trusted in the share of the different
identifiers after it that are known to be of one kind; trusted patterns make
unknown identifiers after them known, which in turn back further patterns.
That goes on over the graph of patterns and identifiers until nothing is added,
and extends the known forms to those that only their context gives away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm import spans
from issueflow.llm.spans import Kind
from issueflow.llm.texts import stored

#: A pattern needs so many different known identifiers of a kind, and so large a share of them.
LEAST_SUPPORT = 5
LEAST_TRUST = 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _small_parts(value: Column) -> Column:
    """Every part is at most 255, leading zeros aside."""
    return F.forall(F.split(value, r"\."), lambda p: F.regexp_like(
        p, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))


def _card(value: Column) -> Column:
    return F.char_length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))


# Possessive repeats, and starts only where a run begins or the last match ended,
# keep the search linear in texts with very long runs.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         signs=("@",), led=True),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", _small_parts, led=True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card, led=True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.char_length(_digits(v)).between(9, 15), ("+",), led=True),
    # a word and the token with a digit after it, which may be an identifier of no known form
    Kind("context", r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]++\x20[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]{5,}+"),
]
BASE = 4


def _bootstrapped(seen: DataFrame) -> DataFrame:
    """Patterns (pattern, best) that can be trusted, from (pattern, token, kind) with known kinds."""
    known = stored(seen.groupBy("pattern", "token").agg(F.max("kind").alias("kind")), "identifier-patterns")
    while True:
        by_kind = known.groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("n"))
        trusted = stored(by_kind.groupBy("pattern").agg(
            F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("most"),
            F.sum("n").alias("all")).where(
            (F.col("most.n") >= LEAST_SUPPORT) & (F.col("most.n") >= LEAST_TRUST * F.col("all"))).select(
            "pattern", F.col("most.kind").alias("best")), "trusted-patterns")
        added = stored(known.where("kind is null").join(trusted, "pattern").groupBy("token").agg(
            F.max("best").alias("found")), "identifiers-found")
        if added.isEmpty():
            return trusted
        # a kind once given stays, so a trusted pattern stays trusted
        known = stored(known.join(added, "token", "left").select(
            "pattern", "token", F.coalesce("kind", "found").alias("kind")), "identifier-patterns")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every whole text.

    Returns doc_id; n_email, n_ip, n_card, n_phone; base_sha256, a digest of the
    spans of these kinds; and spans, which also has those of kind ``context``:
    identifiers of no known form after a trusted word. A null text counts as
    empty and has none. Repeated rows get a row each; other columns are ignored.
    """
    source = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_body"))
    found = stored(spans.find(source, "_body", ["_id"], KINDS), "personal-data-spans")
    parts = F.split("value", " ")
    context = found.where(F.col("kind") == BASE).select(
        "row", "_id", "kind", "end", F.get(parts, 0).alias("pattern"), F.get(parts, 1).alias("token")).withColumn(
        "start", F.col("end") - F.char_length("token")).drop("kind")
    forms = found.where(F.col("kind") < BASE)
    ranges = forms.select(F.col("row").alias("in"), F.col("start").alias("from"), F.col("end").alias("to"))
    unknown = stored(context.join(
        ranges, (F.col("row") == F.col("in")) & (F.col("from") < F.col("end")) & (F.col("to") > F.col("start")),
        "left_anti"), "personal-data-context")
    # known forms lead to their word from their own start, also where they contain spaces
    seeds = forms.where("before is not null").select(F.col("before").alias("pattern"), F.col("value").alias("token"), "kind")
    trusted = _bootstrapped(seeds.unionByName(unknown.select("pattern", "token", F.lit(None).cast("int").alias("kind"))))
    added = unknown.join(trusted, "pattern").select("row", "_id", F.lit(BASE).alias("kind"), "start", "end")
    rows = found.select("row", "_id", F.when(F.col("kind") < BASE, F.col("kind")).alias("kind"), "start", "end")
    names = [k.name for k in KINDS]
    return spans.summary(rows.unionByName(added), names, BASE, ["_id"]).withColumnRenamed("_id", doc_id)
