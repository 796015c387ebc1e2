"""Similarity join of documents by the Jaccard similarity of their word shingles.

Two sets of n elements that are this similar differ in few elements, so if all
elements are put in one order, rare ones first, they must share k elements
among the first (n - least overlap + k). The join uses that in two ways:

- small sets enumerate all pairs (k = 2) of those first elements; a pair is
  far more telling than one element, and small sets have few;
- large sets, whose pairs would be too many, post single elements (k = 1) to
  inverted lists, and the lists are scanned.

Which sets count as small is chosen by comparing the number of pairs with the
length of the lists that the sets would meet. Sets close below the boundary do
both, so no link across it is lost.

Equal sets are joined first by a digest and stand for each other. Sets that
share an entry are first compared by sketches, a bit or two for each element. The
bits in which two sketches differ are never more than the elements in which the
sets do, so no link is lost, and few others pass. What passes is grouped, and the
similarity of each group's members is computed exactly, in blocks of bounded
size, without making a row for a pair. Without the sketches, common passages
would tie ever more sets into one group as the corpus grows. Similar sets are of
similar size, so only sets within about one size step share an entry.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm.components import smallest_reachable
from issueflow.llm.texts import mixed, shingles, stored

#: Only shingles whose hash is in this lowest part of the range are counted; the others come last.
COUNTED = 0.3
#: From how many documents on a shingle belongs to the second and the third class of
#: commonness, and how many bits keep which ones do. None of this changes the links.
CLASSES = ((2, 1 << 25), (64, 1 << 23))
#: Shingle hashes in a block of sets that one task compares (8 bytes each).
BLOCK_HASHES = 2_000_000
#: About how many hashes of other sets one set is compared with at a time.
STEP_HASHES = 500_000


def spare(n: int, percent: int) -> int:
    """How many of n elements a set that is similar enough may lack at most."""
    return n - -(-n * percent // 100)


def sketch(h: np.ndarray) -> bytes:
    """For each of some bits, whether an odd number of the hashes falls on it; at least one bit a hash."""
    width = max(64, 1 << (len(h) - 1).bit_length()) if len(h) else 64
    odd = np.bincount((h & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _sets(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    for text in texts:
        yield shingles(text or "", words)


def common_shingles(docs: DataFrame, text: str, words: int) -> list[np.ndarray]:
    """For each class of commonness a filter: a bit for every hashed shingle in it or above.

    A text mostly has shingles of its own. If these come first, only texts that
    repeat others share entries at all. The counts are exact and cover all
    documents; the filters have a fixed size, so the driver can hold them.
    """
    top = np.uint64(int(COUNTED * (1 << 64)))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [h[:np.searchsorted(h, top)] for h in _sets(batch["text"], words)]
            yield pd.DataFrame({"h": np.concatenate([np.zeros(0, np.uint64), *parts]).astype(np.int64)})

    often = stored(docs.select(F.col(text).alias("text")).mapInPandas(counted, "h long").groupBy("h").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= CLASSES[0][0]), "common-shingles")
    filters = []
    for least, size in CLASSES:
        bit = f"pmod(shiftrightunsigned(h, 8), {size})"
        found = often.where(F.col("n") >= least).groupBy(F.expr(f"shiftright({bit}, 6)").alias("place")).agg(
            F.expr(f"bit_or(shiftleft(1L, cast({bit} % 64 as int)))").alias("bits")).toArrow()
        filters.append(np.zeros(size // 64, np.int64))
        filters[-1][found["place"].to_numpy()] = found["bits"].to_numpy()
    return [f.view(np.uint64) for f in filters]


def commonness(h: np.ndarray, filters: list[np.ndarray]) -> np.ndarray:
    """The class of each hash, 0 for those that one document has; the uncounted ones come last."""
    out = np.zeros(len(h), np.int8)
    for bits in filters:
        bit = (h >> np.uint64(8)) % np.uint64(len(bits) * 64)
        out += (bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(np.int8)
    out[h >= np.uint64(int(COUNTED * (1 << 64)))] = len(filters) + 1
    return out


def _described(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """(doc_id, n, digest, sketch, first, scan): set size, digest and sketch, its first elements, list lengths."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, text, words))
    lists = np.array([0, *[least for least, _ in CLASSES], CLASSES[0][0]], float)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, digests, sketches, first, scan = [], [], [], [], []
            for h in _sets(batch["text"], words):
                rank = commonness(h, common.value)
                order = np.argsort(rank, kind="stable")[:spare(len(h), percent) + 2]
                n.append(len(h))
                digests.append(xxhash.xxh3_128_digest(h.tobytes()))
                sketches.append(sketch(h))
                first.append(h[order].astype(np.int64))
                scan.append(float(lists[rank[order]].sum()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": n, "digest": digests, "sketch": sketches,
                                "first": first, "scan": scan})

    kind = dict(docs.dtypes)[doc_id]
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        describe, f"doc_id {kind}, n long, digest binary, sketch binary, first array<long>, scan double")


def boundary(sets: DataFrame, percent: int) -> int:
    """The size up to which enumerating pairs costs less than scanning inverted lists.

    Compares, for sets of about one size, the number of their pairs with the
    number of their elements and of the sets that the elements' lists hold.
    """
    binned = sets.groupBy(F.floor(F.log2("n") * 4).alias("bin")).agg(
        F.max("n").alias("n"), F.avg("scan").alias("scan")).orderBy("bin").collect()
    limit = 0
    for row in binned:  # one row for each quarter of a power of two
        first = spare(row["n"], percent) + 2
        if first * (first - 1) / 2 > first - 1 + row["scan"]:
            break
        limit = row["n"]
    return limit


def size_steps(n: Column, percent: int) -> Column:
    """The two size steps that a set of n elements is in; similar sets have one in common.

    A step spans the sizes that may be similar to its smallest, so similar sets
    are in the same step or the next, and each set is counted to its next one too.
    """
    width = -math.log(percent / 100) * (1 + 1e-9) if percent < 100 else 1e-9
    step = F.floor(F.log(n) / width)
    return F.array(step, step + 1)


def _entries(sets: DataFrame, limit: int, percent: int) -> DataFrame:
    """(entry, step, member): the pairs that small sets enumerate, and the elements that others post, by size step."""

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            entries, lengths = [np.zeros(0, np.uint64)], []
            for n, first in zip(batch["n"], batch["first"], strict=True):
                h, own = np.asarray(first).astype(np.uint64), []
                if n <= limit:
                    a, b = np.triu_indices(len(h), 1)
                    own.append(mixed(np.minimum(h[a], h[b]) * np.uint64(0x9E3779B97F4A7C15) + np.maximum(h[a], h[b])))
                if n > limit * percent / 100:
                    own.append(h[:spare(int(n), percent) + 1])
                entries += own
                lengths.append(sum(map(len, own)))
            yield pd.DataFrame({"entry": np.concatenate(entries).astype(np.int64),
                                "n": np.repeat(batch["n"].to_numpy(), lengths),
                                "member": np.repeat(batch["member"].to_numpy(), lengths)})

    kind = dict(sets.dtypes)["member"]
    entries = sets.select("member", "n", "first").mapInPandas(enter, f"entry long, n long, member {kind}")
    return entries.select("entry", F.explode(size_steps(F.col("n"), percent)).alias("step"), "member")


def _walked(members: np.ndarray, size: np.ndarray, percent: int,
            like: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each set, the smallest member that leads to it from set to set.

    Each set reached is compared, at once, with all sets of similar size not
    reached yet, so sets already known to belong together are not compared.
    ``like`` picks from the places it gets those that the set at a place leads to.
    """
    label, left = members.copy(), np.ones(len(members), bool)
    for root in np.argsort(members, kind="stable"):
        if not left[root]:
            continue
        left[root] = False
        reached = [root]
        while reached:
            x = reached.pop()
            rest = np.flatnonzero(left & (size * 100 >= size[x] * percent) & (size * percent <= size[x] * 100))
            if len(rest):
                hit = like(x, rest)
                left[hit] = False
                label[hit] = members[root]
                reached.extend(hit)
    return label


def linked(members: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest member that links of at least ``percent`` lead to."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    size = np.array([len(s) for s in sets])
    start = np.concatenate(([0], np.cumsum(size)))
    mark = np.zeros(codes.max(initial=0) + 1, bool)

    def like(x: int, rest: np.ndarray) -> np.ndarray:
        own = codes[start[x]:start[x + 1]]
        mark[own] = True
        step = np.cumsum(size[rest]) // STEP_HASHES
        hits = []
        for part in np.split(rest, np.flatnonzero(np.diff(step)) + 1):
            lengths = size[part]
            offsets = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            places = np.arange(lengths.sum()) + np.repeat(start[part] - offsets, lengths)
            common = np.add.reduceat(mark[codes[places]], offsets, dtype=np.int64)
            hits.append(part[common * 100 >= (size[x] + lengths - common) * percent])
        mark[own] = False
        return np.concatenate(hits)

    return _walked(members, size, percent, like)


def maybe_linked(members: np.ndarray, size: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """For each set, the smallest member that leads to it by links that the sketches do not rule out."""
    width = min(map(len, sketches)) // 8  # a wider sketch folds to a narrower one
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width)) for s in sketches])

    def like(x: int, rest: np.ndarray) -> np.ndarray:
        hits = []
        for part in np.split(rest, range(STEP_HASHES // width, len(rest), STEP_HASHES // width)):
            apart = np.bitwise_count(bits[part] ^ bits[x]).sum(axis=1, dtype=np.int64)
            hits.append(part[apart * (100 + percent) <= (size[part] + size[x]) * (100 - percent)])
        return np.concatenate(hits)

    return _walked(members, size, percent, like)


def _candidates(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst): enough pairs to connect all sets that share an entry and may be linked by their sketches."""
    lists = entries.groupBy("entry", "step").agg(F.array_sort(F.collect_set("member")).alias("members")).where(
        F.size("members") > 1)
    # similar sets share many entries, and so many lists are equal
    lists = stored(lists.groupBy(F.xxhash64("members").alias("list"), F.size("members").alias("size")).agg(
        F.first("members").alias("members")), "jaccard-lists")
    sketched = lists.select("list", "size", F.explode("members").alias("member")).join(
        sets.select("member", "n", "sketch"), "member")
    met = sketched.groupBy("list", "size").agg(F.collect_list(F.struct("member", "n", "sketch")).alias("sets"))
    kind = dict(sets.dtypes)["member"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("sets")
            member, n, sketches = column.flatten().flatten()
            members, size, sketches = member.to_numpy(False), n.to_numpy(False), sketches.to_pylist()
            ends = np.cumsum(column.value_lengths().to_numpy(False))
            labels = [maybe_linked(members[a:b], size[a:b], sketches[a:b], percent)
                      for a, b in pairwise([0, *ends.tolist()])]
            label = np.concatenate([members[:0], *labels])
            found = label != members
            yield pa.RecordBatch.from_arrays([pa.array(members[found], member.type), pa.array(label[found], member.type)],
                                             names=["src", "dst"])

    return met.select("sets").mapInArrow(compare, f"src {kind}, dst {kind}")


def _verified(docs: DataFrame, groups: DataFrame, doc_id: str, text: str, words: int,
              percent: int) -> DataFrame:
    """(src, dst): enough links to connect all sets of a group that are connected by links.

    ``groups`` has member, cluster and n. A cluster with too many hashes for one task is dealt out into blocks, and every
    two blocks meet in a task.
    """
    blocks = groups.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_HASHES).alias("blocks"))
    own = F.pmod(F.xxhash64("member"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = (groups.join(blocks, "cluster").withColumn("own", own).withColumn("other", other)
             .select("member", F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("task")))
    source = docs.select(F.col(doc_id).alias("member"), F.col(text).alias("text"))
    kind = dict(groups.dtypes)["member"]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [(m, h) for m, t in zip(group["member"], group["text"], strict=True) if len(h := shingles(t or "", words))]
        members = np.array([m for m, _ in sets], group["member"].dtype)
        label = linked(members, [h for _, h in sets], percent)
        found = label != members
        return pd.DataFrame({"src": members[found], "dst": label[found]})

    return (source.join(dealt, "member").groupBy("task")
            .applyInPandas(compare, f"src {kind}, dst {kind}"))


def similarity_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                       percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents connected by links of similar word sets.

    Two documents are linked if at least ``percent`` % of the distinct word
    shingles of both are common to them. ``component_id`` is the smallest id
    reachable by links, a document's own included. A document without words has
    n_shingles 0 and is linked with none. Ids are expected to be unique and not
    null; rows with a repeated id count as documents of their own that share a
    result, and rows without an id are left out. Other columns are ignored.
    """
    docs = docs.where(F.col(doc_id).isNotNull())
    described = stored(_described(docs, doc_id, text, words, percent), "jaccard-sets")
    described_sets = described.where("n > 0")
    distinct = described_sets.groupBy("digest").agg(
        F.min(F.struct("doc_id", "n", "sketch", "first", "scan")).alias("s")).select(
        "digest", F.col("s.doc_id").alias("member"), "s.n", "s.sketch", "s.first", "s.scan")
    distinct = stored(distinct, "jaccard-distinct-sets")
    entries = _entries(distinct, boundary(distinct, percent), percent)
    groups = smallest_reachable(_candidates(entries, distinct, percent)).select(
        F.col("id").alias("member"), F.col("root").alias("cluster")).join(distinct.select("member", "n"), "member")
    links = _verified(docs, groups, doc_id, text, words, percent)
    classes = smallest_reachable(links).select(F.col("id").alias("member"), "root")
    named = distinct.select("digest", "member").join(classes, "member", "left").select(
        "digest", F.coalesce("root", "member").alias("component"))
    return described.select("doc_id", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(
        named, "digest", "left").select(
        F.col("doc_id").alias(doc_id), F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"))
