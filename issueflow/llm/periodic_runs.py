"""Stretches in which a text repeats itself, found while its words are appended.

For every power of two B, each completed block of B words has a catcher. It
waits for the block to return 1 to 2 blocks later. As words are appended, the
hash of the last B words is compared with the block that may return there; if
two neighbouring blocks return at one distance q, the words between make a
square: the same q words twice in a row. Squares of one distance merge into a
run, which grows as long as each word equals the one q words before it. A run
of at least four periods has three of them to return in, which always hold two
whole blocks, so none is missed. Any number of words can be appended at a time;
their comparisons then advance together, as arrays.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.llm.slices import map_slices
from issueflow.llm.texts import mixed

#: A run has at least so many words, and so many times its period.
MIN_WORDS, MIN_PERIODS = 6, 4
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two arrays have in common from their start on."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done:done + step] != b[done:done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return len(a)


class Catchers:
    """The runs of a growing sequence of words, given as numbers.

    ``longest`` is the number of words of the longest part in which runs are
    wanted. Parts are kept apart by numbers that occur once.
    """

    def __init__(self, longest: int):
        self.longest = longest
        self.words = np.zeros(0, np.int64)
        #: For each block size: a position, and from there on the hash of the words in a block's length.
        self.hashes: list[tuple[int, np.ndarray]] = []
        self.squares: list[list[int]] = []  # start, end and period, grown as far as the words go

    def append(self, words: np.ndarray) -> None:
        before = len(self.words)
        self.words = np.concatenate([self.words, words])
        for square in self.squares:
            if square[1] == before:
                square[1] += agreeing(self.words[before:], self.words[before - square[2]:len(self.words) - square[2]])
        below_at, below = 0, mixed(words.astype(np.uint64))
        level = 0
        while (size := 1 << level) <= len(self.words) and size * MIN_PERIODS <= self.longest:
            if level == len(self.hashes):
                self.hashes.append((0, np.zeros(0, np.uint64)))
            at, known = self.hashes[level]
            done = at + len(known)
            if level:  # the hash of two halves
                first, last = done - below_at, len(self.words) - size + 1 - below_at
                half = size // 2
                new = mixed(below[first:last] * _FACTOR + below[first + half:last + half])
            else:
                new = below
            hashes = np.concatenate([known, new])
            self._catch(at, hashes, done, level)
            below_at, below = at, hashes
            rest = max(0, len(hashes) - 4 * size)  # what later words are compared with
            self.hashes[level] = (at + rest, hashes[rest:].copy())
            level += 1

    def _catch(self, at: int, hashes: np.ndarray, done: int, level: int) -> None:
        """Squares that are completed by blocks which return at position ``done`` or later."""
        size = 1 << level
        first = max(done >> level, 2) - 1 << level  # a block's start
        if first - size < at:
            first += size
        if at + len(hashes) <= first + size:
            return
        blocks = np.repeat(hashes[first - size - at::size], size)
        returned = hashes[first - at:] == blocks[:len(hashes) - first + at]
        caught = returned[size:] & returned[:-size]
        if not caught.any():
            return
        begins = caught.copy()
        begins[size:] &= ~caught[:-size]
        place = np.flatnonzero(begins) + first + size
        start = (place >> level) - 2 << level
        period, end = place - start - size, place + size
        for s, e, p in np.stack([start, end, period], 1)[~self._inside(start, end, 2 * size)].tolist():
            self._merge(s, e, p)

    def _inside(self, start: np.ndarray, end: np.ndarray, limit: int) -> np.ndarray:
        """Which stretches lie in a known one of a period below ``limit``; it is then theirs as well."""
        known = np.array(sorted(s for s in self.squares if s[2] < limit)).reshape(-1, 3)
        reach = np.concatenate([[-1], np.maximum.accumulate(known[:, 1])])
        return reach[np.searchsorted(known[:, 0], start, "right")] >= end

    def _merge(self, start: int, end: int, period: int) -> None:
        words = self.words
        if (words[start + period:end] != words[start:end - period]).any():
            return  # only the hashes were equal
        end += agreeing(words[end:], words[end - period:len(words) - period])
        start -= agreeing(words[:start][::-1], words[period:start + period][::-1])
        self.squares.append([start, end, period])

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of each run, by start and then period."""
        found = {(s, e - s, p) for s, e, p in self.squares if e - s >= max(MIN_WORDS, MIN_PERIODS * p)}
        return sorted(found, key=lambda run: (run[0], run[2]))


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words. Texts of about one length are searched together."""
    number: dict[bytes, int] = defaultdict(lambda: len(number))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    long_enough = sorted((i for i, t in enumerate(texts) if len(t) >= MIN_WORDS), key=lambda i: len(texts[i]))
    for _, group in groupby(long_enough, key=lambda i: len(texts[i]).bit_length()):
        members = list(group)
        parts, starts, at = [], [], 0
        for i in members:
            starts.append(at)
            parts += [np.fromiter(map(number.__getitem__, texts[i]), np.int64, len(texts[i])), np.array([-1 - i])]
            at += len(texts[i]) + 1
        catchers = Catchers(len(texts[members[-1]]))
        catchers.append(np.concatenate(parts))
        for start, length, period in catchers.runs():
            k = int(np.searchsorted(starts, start, "right")) - 1
            out[members[k]].append((start - starts[k], length, period))
    return out


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed): where each whole text repeats itself, and the text without repeats.

    A run is a stretch of words, as long as it can be, in which every word
    equals the one ``period`` words before it; ``period`` is the smallest such
    number, and the run has at least 6 words and 4 periods. ``runs`` lists
    start (counted in words from 0), length and period, by start and then
    period. ``collapsed`` keeps the first period of every run and joins the
    words by one space. Words stand between ASCII white space and are compared
    exactly. A null, empty or blank text has no runs and collapses to "". Every
    row gives a row, repeated ones and those without an id too; other columns
    are ignored. A text is held whole by the task that reads it.
    """

    def compute(part: pa.RecordBatch, texts: list[bytes]) -> list[pa.Array]:
        words = [t.split() for t in texts]
        runs = runs_of(words)
        flat = np.array([r for of_text in runs for r in of_text], np.int64).reshape(-1, 3)
        spans = pa.StructArray.from_arrays([pa.array(flat[:, c]) for c in range(3)], names=["start", "length", "period"])
        ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
        left = [b" ".join(without_repeats(w, r)) for w, r in zip(words, runs, strict=True)]
        return [part.column("id"), pa.ListArray.from_arrays(pa.array(ends), spans), pa.array(left, pa.binary()).cast(pa.string())]

    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    made = map_slices(source, "text", compute, f"id {dict(source.dtypes)['id']}, "
                      "runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return made.withColumnRenamed("id", doc_id)


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each text its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smallest period;
    without runs the four columns of the longest one are null. For nulls and odd
    texts see ``find_runs``.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs, doc_id, text).withColumn("longest", longest).select(
        doc_id, F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        (-F.col("longest.shortness")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-longest.shortness * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
