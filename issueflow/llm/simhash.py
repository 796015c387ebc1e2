"""Groups of texts whose 64-bit similarity fingerprints differ in few bits.

Two fingerprints that differ in at most ``MAX_BITS`` bits have at least
8 - ``MAX_BITS`` equal bytes at equal positions. An inverted index lists
fingerprints by their bytes and positions. A list by one byte would hold one
fingerprint in 256, so a list goes by four positions at once: the positions
form four couples, two differing bytes leave two couples whole, and each two
couples have their lists. Within a list the equal bytes of a pair are counted,
pairs with too few are dropped, and the bits of the others are compared.

Equal fingerprints are one entry. A list that is still long is split by two
more positions, of which two more must agree. As two bytes are left free then,
no list has over 65,536 fingerprints, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm.components import smallest_reachable
from issueflow.llm.slices import map_slices
from issueflow.llm.texts import stored

MAX_BITS = 2
MIN_EQUAL_BYTES = 8 - MAX_BITS
SEED = 42
COUPLES = [(0, 1), (2, 3), (4, 5), (6, 7)]
#: Fingerprints in a list from which on it is split by two more positions.
LONG_LIST = 512


def _mask(positions: tuple[int, ...]) -> int:
    """The bits of these bytes, as a signed 64-bit number."""
    return int.from_bytes(bytes(255 if i in positions else 0 for i in range(8)), "little", signed=True)


def shingles_of(text: bytes, words: int) -> list[bytes]:
    """All runs of ``words`` words, repeats included; of fewer words the whole sequence."""
    found = text.lower().split()  # of UTF-8 bytes this lowers A-Z alone
    if len(found) < words:
        return [b" ".join(found)] if found else []
    return list(map(b" ".join, zip(*[found[i:] for i in range(words)])))


def fingerprints_of(texts: list[bytes], words: int = 3) -> np.ndarray:
    """For each text the bits that are set in over half of its shingles' hashes; 0 without words."""
    shingles = [shingles_of(t, words) for t in texts]
    count = np.fromiter(map(len, shingles), np.int64, len(texts))
    hashes = np.fromiter((h for s in shingles for h in map(xxhash.xxh64_intdigest, s, repeat(SEED))),
                         np.uint64, int(count.sum()))
    out = np.zeros(len(texts), np.uint64)
    if len(hashes):
        filled = np.flatnonzero(count)
        starts = np.concatenate([[0], np.cumsum(count[filled])[:-1]])
        often = np.zeros((len(filled), 64), bool)
        for bit in range(64):
            is_set = (hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int32)
            often[:, bit] = np.add.reduceat(is_set, starts) * 2 > count[filled]
        out[filled] = np.packbits(often, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """(doc_id, fingerprint): the similarity fingerprint of each whole text, as a signed number."""

    def compute(part: pa.RecordBatch, texts: list[bytes]) -> list:
        return [part.column("id"), fingerprints_of(texts, words).view(np.int64)]

    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return map_slices(source, "text", compute, f"id {dict(source.dtypes)['id']}, fingerprint long").withColumnRenamed(
        "id", doc_id)


def linked(members: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """For each fingerprint of a list, the smallest member that links lead to.

    Each one reached is compared at once with all that are not reached yet.
    """
    order = np.argsort(members, kind="stable")
    prints, label = prints[order], members[order].copy()
    left = np.arange(len(prints))
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            differ = prints[left] ^ prints[reached.pop()]
            equal_bytes = np.count_nonzero(differ.view(np.uint8).reshape(-1, 8) == 0, axis=1)
            near = equal_bytes >= MIN_EQUAL_BYTES
            near[near] = np.bitwise_count(differ[near]) <= MAX_BITS
            label[left[near]] = label[root]
            reached.extend(left[near])
            left = left[~near]
    out = np.empty_like(label)
    out[order] = label
    return out


def _by_positions(entries: DataFrame, groups: list[tuple[int, ...]], agreed: Column) -> DataFrame:
    """An entry for each group of positions: ``mask`` covers them and those ``agreed``, ``bytes`` is what stands there."""
    masks = F.explode(F.array(*[F.lit(_mask(g)) for g in groups]))
    return entries.withColumn("group", masks).select(
        "member", "fingerprint", agreed.bitwiseOR(F.col("group")).alias("mask")).withColumn(
        "bytes", F.col("fingerprint").bitwiseAND(F.col("mask")))


def links(prints: DataFrame) -> DataFrame:
    """(src, dst): enough links to connect all that are connected, of distinct (member, fingerprint) rows."""
    halves = [a + b for a, b in combinations(COUPLES, 2)]
    entries = _by_positions(prints, halves, F.lit(0).cast("long"))
    lengths = entries.groupBy("mask", "bytes").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    entries = stored(entries.join(lengths, ["mask", "bytes"]), "fingerprint-lists")
    long = entries.where(F.col("length") > LONG_LIST).select("member", "fingerprint", F.col("mask").alias("agreed"))
    split = _by_positions(long, list(combinations(range(8), 2)), F.col("agreed")).where(
        F.bit_count("mask") == 8 * MIN_EQUAL_BYTES)
    kind = dict(prints.dtypes)["member"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members, found in zip(batch["members"], batch["prints"], strict=True):
                members = np.asarray(members)
                label = linked(members, np.asarray(found).view(np.uint64))
                if (other := label != members).any():
                    yield pd.DataFrame({"src": members[other], "dst": label[other]})

    parts = [entries.where(F.col("length") <= LONG_LIST), split]
    found = None
    for part in parts:
        lists = part.groupBy("mask", "bytes").agg(F.collect_list(F.struct("member", "fingerprint")).alias("e")).where(
            F.size("e") > 1).select(F.col("e.member").alias("members"), F.col("e.fingerprint").alias("prints"))
        made = lists.mapInPandas(compare, f"src {kind}, dst {kind}")
        found = made if found is None else found.unionByName(made)
    return found


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents connected by fingerprints of up to 2 differing bits.

    ``fingerprint`` has 16 hex digits, ``component_id`` is the smallest id
    reachable by links, a document's own included. Null, empty and blank texts
    have fingerprint 0 and are linked like others. Rows without an id are left
    out; rows that share an id are documents of their own. Other columns are
    ignored, and an empty table gives no rows.
    """
    prints = stored(fingerprints(docs.where(F.col(doc_id).isNotNull()), doc_id, text, words).select(
        F.col(doc_id).alias("id"), "fingerprint"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("member"))
    roots = smallest_reachable(links(distinct)).select(F.col("id").alias("member"), "root")
    named = distinct.join(roots, "member", "left").select("fingerprint", F.coalesce("root", "member").alias("component"))
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
