"""Phrases whose words stand together far more often than chance would have it.

The phrases of a corpus form a weighted de Bruijn graph: a node is a phrase of
n-1 words, and an edge, weighted by its number of occurrences, a phrase of n
words that leads from its first n-1 words to its last. Only the longest phrases
are counted in the texts, one at each word. What flows out of a node, plus the
pieces of text that end with it, is how often the node itself occurs; so the
counts of all shorter phrases follow from those of the longest, step by step. A
node whose whole flow takes one edge is part of a longer phrase and is merged
into it.

Words next to each other that rarely meet can be in no frequent phrase, so
texts are cut between them first, which changes no count that matters.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issueflow.llm.slices import map_slices
from issueflow.llm.texts import mixed, stored

#: Marks that end a piece of text, and a byte that no UTF-8 text has, to stand for them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"\xff"
MARKED = bytes.maketrans(PIECE_ENDS, END * len(PIECE_ENDS))
#: Bits that keep which pairs of words are frequent. Pairs that share a bit cost time, not correctness.
PAIR_BITS = 1 << 26
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of some texts as numbers, 0 for the end of a piece, and which languages they are in."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        number: dict[bytes, int] = defaultdict(lambda: len(number))
        number[END]
        split = [t.lower().translate(MARKED).replace(END, b" \xff ").split() for t in texts]
        parts = [np.zeros(1, np.int64)]
        for words in split:
            parts += [np.fromiter(map(number.__getitem__, words), np.int64, len(words)), parts[0]]
        self.ids = np.concatenate(parts)
        self.names = list(number)
        names = sorted(set(langs))
        place = {name: i for i, name in enumerate(names)}
        lang = np.fromiter(map(place.__getitem__, langs), np.int64, len(langs))
        self.langs = names
        self.lang = np.concatenate([[0], np.repeat(lang, [len(w) + 1 for w in split])]).astype(np.int64)
        digest = xxhash.xxh3_64_intdigest
        self.hashes = np.fromiter(map(digest, self.names), np.uint64, len(self.names))
        # seeded, as the word "en" in a Spanish text is not the word "es" in an English one
        self.lang_hashes = np.fromiter((digest(n.encode(), seed=1) for n in names), np.uint64, len(names))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """For each place whether a word and its successor are in one piece, and a hash of both and the language."""
        h = self.hashes[self.ids]
        both = (self.ids[:-1] > 0) & (self.ids[1:] > 0)
        return both, mixed(h[:-1] * _FACTOR + h[1:] + self.lang_hashes[self.lang[1:]])


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A bit for the hash of every two neighbouring words that occur together ``least`` times or more.

    The counts are exact and cover all texts. The bits have a fixed size, so
    that they can go through the driver to all tasks.
    """

    def count(part: pa.RecordBatch, texts: list[bytes]) -> list:
        both, pair = Words(part.column("lang").to_pylist(), texts).pairs()
        found, n = np.unique(pair[both], return_counts=True)
        return [found.view(np.int64), n.astype(np.int64)]

    counted = map_slices(docs, "text", count, "pair long, n long")
    often = counted.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = f"pmod(pair, {PAIR_BITS})"
    words = often.groupBy(F.expr(f"shiftright({bit}, 6)").alias("place")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({bit} % 64 as int)))").alias("bits")).toArrow()
    bits = np.zeros(PAIR_BITS // 64, np.int64)
    bits[words["place"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def longest_phrases(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """(lang, phrase, words, n): how often each phrase starts a place and is the longest to do so.

    A phrase has up to ``longest`` words and ends early only where its piece
    does, or where two words meet that rarely stand together.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_pairs(docs, least))

    def count(part: pa.RecordBatch, texts: list[bytes]) -> list:
        words = Words(part.column("lang").to_pylist(), texts)
        both, pair = words.pairs()
        bit = (pair % np.uint64(PAIR_BITS)).astype(np.int64)
        on = both & (frequent.value[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
        place = np.flatnonzero(words.ids)
        key = mixed(words.hashes[words.ids[place]] + words.lang_hashes[words.lang[place]])
        size, going = np.ones(len(place), np.int64), np.ones(len(place), bool)
        on = np.append(on, [False] * longest)
        for k in range(1, longest):
            going &= on[place + k - 1]
            now = place[going]
            key[going] = mixed(key[going] * _FACTOR + words.hashes[words.ids[now + k]])
            size[going] += 1
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        names, ids = words.names, words.ids
        phrases = [b" ".join([names[i] for i in ids[at:at + length]])
                   for at, length in zip(place[first].tolist(), size[first].tolist(), strict=True)]
        langs = [words.langs[i] for i in words.lang[place[first]]]
        return [pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                size[first].astype(np.int32), n.astype(np.int64)]

    return map_slices(docs, "text", count, "lang string, phrase string, words int, n long")


def phrase_counts(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """(lang, phrase, words, n): phrases of up to ``longest`` words that occur ``least`` times or more.

    Single words are all there, with their exact counts.
    """
    counted = stored(longest_phrases(docs, least, longest), "longest-phrases")
    level, levels = None, []
    for size in range(longest, 0, -1):
        ends = counted.where(F.col("words") == size).select("lang", "phrase", "n")
        if level is not None:  # what flows out of each node
            ends = ends.unionByName(level.select("lang", F.substring_index("phrase", " ", size).alias("phrase"), "n"))
        level = stored(ends.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrase-counts")
        kept = level if size == 1 else level.where(F.col("n") >= least)
        levels.append(kept.select("lang", "phrase", F.lit(size).alias("words"), "n"))
    out = levels[0]
    for kept in levels[1:]:
        out = out.unionByName(kept)
    return out


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 100, longest: int = 5,
                 top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language that cohere most.

    A phrase has 2 to ``longest`` words of one piece of text and occurs a times,
    ``least`` or more; overlapping occurrences count. Cut in two after some
    word, its parts occur l and r times among the n words of the language, and
    score is 1000 a n / (l r), rounded down, at the cut where it is lowest, the
    first of equal ones. Phrases that only occur inside one longer phrase are
    left out. Words are lowered (A-Z) and stand between spaces or tabs; pieces
    end at punctuation marks and line breaks. A null language is ``und``. Null,
    empty and blank texts have no phrases, repeated rows count each, and other
    columns are ignored.
    """
    source = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = phrase_counts(source, least, longest)
    total = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = stored(counts.where(F.col("n") >= least), "frequent-phrases")
    phrases = frequent.where("words > 1")
    # if a longer phrase is as frequent, so is every phrase between, and one word more tells
    within = phrases.where("words > 2").select("lang", F.explode(F.expr(
        "array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")).alias("phrase"),
        F.col("n").alias("inside"))
    within = within.groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
    own = phrases.join(within, ["lang", "phrase"], "left").where("inside is null or inside < n")
    cuts = own.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
                       F.expr("substring_index(phrase, ' ', k - words)").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    a, n, l, r = (F.col(c).cast("decimal(19, 0)") for c in ("a", "n", "l", "r"))  # products pass 64 bits
    cuts = cuts.join(total, "lang").withColumns({"over": (a * 1000).cast("decimal(19, 0)") * n, "under": l * r})
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("c"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.select("lang", "phrase", "a", "c.l", "c.r", "n", "c.score").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
