"""Where patterns match in texts: spans in code points, found with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A named pattern. ``signs``: strings of which a matching text has at least one.

    ``led``: the word before each match is wanted too.
    """

    name: str
    pattern: str
    keep: Callable[[Column], Column] = lambda value: F.lit(True)
    signs: tuple[str, ...] = ()
    led: bool = False


def _word_before(gap: Column) -> Column:
    """The last word without digits of what precedes a match; signs such as a bracket may stand between."""
    return F.nullif(F.regexp_extract(
        F.substring_index(gap, " ", -2), r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D0-9]++)\x20[^\x20\x09-\x0D0-9]*+$", 1), F.lit(""))


def _pieces(text: Column, number: int, kind: Kind) -> Column:
    """For each match in turn: its value, and the length of the text between it and the last one.

    Splitting a text by the pattern gives what lies between the matches, so
    both are found without a search for each match.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    piece = F.transform(
        F.arrays_zip(matches.alias("value"), between.alias("gap")),
        lambda z, i: F.struct(F.lit(number).alias("kind"), i.alias("i"),
                              F.char_length(z["gap"]).alias("gap"), z["value"].alias("value"),
                              (_word_before(z["gap"]) if kind.led else F.lit(None).cast("string")).alias("before")))
    found = F.filter(piece, lambda p: p["value"].isNotNull())
    likely = F.lit(True)
    if kind.signs:
        likely = F.lit(False)
        for sign in kind.signs:
            likely = likely | F.contains(text, F.lit(sign))
    return F.when(likely & F.regexp_like(text, F.lit(kind.pattern)), found)


def find(docs: DataFrame, text: str, carry: list[str], kinds: list[Kind]) -> DataFrame:
    """(row, *carry, kind, start, end, value, before): the kept matches of each row's whole text.

    Matches of a kind are the leftmost ones that do not overlap; one that
    ``keep`` rejects is dropped after the search. ``kind`` is the number of the
    kind in the list, ``end`` is exclusive. A text without any kept match, a null
    one too, still has a row with ``kind`` null, so that no document is lost.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row"), *carry,
                         F.coalesce(F.col(text), F.lit("")).alias("_text"))
    pieces = F.array_compact(F.array(*[_pieces(F.col("_text"), n, k) for n, k in enumerate(kinds)]))
    rows = source.select("row", *carry, F.explode_outer(F.flatten(pieces)).alias("p")).select(
        "row", *carry, "p.*").repartition("row")
    in_text = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    length = F.char_length("value")
    placed = rows.withColumn("end", F.sum(F.col("gap") + length).over(in_text)).withColumn(
        "start", F.col("end") - length)
    kept = F.lit(False)
    for n, k in enumerate(kinds):
        kept = kept | ((F.col("kind") == n) & k.keep(F.col("value")))
    kept = F.coalesce(kept, F.lit(False))
    return placed.select("row", *carry, *[F.when(kept, F.col(c)).alias(c)
                                          for c in ("kind", "start", "end", "value", "before")])


def as_text(spans: Column, names: list[str]) -> Column:
    """Spans (start, kind, end) as ``name:start:end``, by start and then kind, joined by commas."""
    name = F.array(*[F.lit(n) for n in names])
    return F.array_join(F.transform(
        F.array_sort(spans), lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def summary(spans: DataFrame, names: list[str], base: int, carry: list[str],
            more: dict[str, Column] | None = None) -> DataFrame:
    """One row for each text: counts of the first ``base`` kinds, their digest, and all spans.

    Columns: carry, n_<name> of each base kind, base_sha256, spans, and the
    aggregates in ``more``.
    """
    more = more or {}
    span = F.struct("start", "kind", "end")
    every = F.collect_list(F.when(F.col("kind").isNotNull(), span))
    grouped = spans.groupBy("row", *carry).agg(
        *[F.count_if(F.col("kind") == n).alias(f"n_{names[n]}") for n in range(base)], every.alias("_spans"),
        *[c.alias(n) for n, c in more.items()])
    of_base = F.filter("_spans", lambda s: s["kind"] < base)
    return grouped.select(*carry, *[f"n_{n}" for n in names[:base]],
                          F.sha2(as_text(of_base, names), 256).alias("base_sha256"),
                          as_text(F.col("_spans"), names).alias("spans"), *more)
