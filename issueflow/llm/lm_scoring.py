"""Scores of texts by a bigram language model learned from the corpus itself.

No machine holds the model. Texts are gathered in blocks of about a million
tokens. Each block asks for its distinct words and word pairs, once each
however often they occur, and says how often it has them in training texts.
The questions are dealt by hash to shards; a shard adds up the counts of all
blocks, keeps the pairs in a compact trie and answers every block. So a
frequent word costs a shard one entry for each block, not one for each
occurrence.

The probability of a word w after v is (c(v, w) + s * p(w)) / (c(v) + s): a
word seen often after v counts by itself, others by their frequency p(w). The
weight s grows with c(v), as does the number of words that may follow v.
p(w) sets aside, for words never seen in training, what words seen only
slightly leave over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm.ngram_trie import Trie
from issueflow.llm.texts import hashed, stored, words_of

BLOCK_TOKENS = 1_000_000
#: Bits of the hashes of a word that make the key of a pair.
PAIR_BITS = 28
#: Blocks whose questions one shard can answer at a time.
BLOCKS_PER_SHARD = 4
END = b"\n"
#: Weight of a word's own frequency after a context that occurs c times: WEIGHT * c ** GROWTH.
WEIGHT, GROWTH = 2.0, 0.85
DISCOUNT = 0.7


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte, first bytes first, which compresses well when they are sorted."""
    width = numbers.dtype.itemsize
    return numbers.astype(numbers.dtype.newbyteorder(">")).view(np.uint8).reshape(-1, width).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    by_number = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T)
    return by_number.view(np.dtype(kind).newbyteorder(">")).ravel().astype(kind)


def _blocks(docs: DataFrame, doc_id: str, text: str, learn_from: Column) -> DataFrame:
    """(block, ids, learn, lengths, words, codes): texts as numbers in the block's own word list."""
    kind = dict(docs.dtypes)[doc_id]
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"),
                         F.coalesce(learn_from, F.lit(False)).alias("learn"))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, learn, parts, tokens = [], [], [], 0
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for id_, body, use in zip(batch["id"], batch["text"], batch["learn"], strict=True):
                ids.append(id_)
                learn.append(use)
                parts.append(hashed([*words_of(body or ""), END]))
                tokens += len(parts[-1])
                if tokens >= BLOCK_TOKENS:
                    yield block(number, ids, learn, parts)
                    ids, learn, parts, tokens, number = [], [], [], 0, number + 1
        if ids:
            yield block(number, ids, learn, parts)

    def block(number: int, ids: list, learn: list, parts: list[np.ndarray]) -> pd.DataFrame:
        words, codes = np.unique(np.concatenate(parts), return_inverse=True)
        return pd.DataFrame({"block": [number], "ids": [ids], "learn": [learn], "lengths": [list(map(len, parts))],
                             "words": [_planes(words)], "codes": [_planes(codes.astype(np.uint32))]})

    return source.mapInPandas(gather, f"block long, ids array<{kind}>, learn array<boolean>, "
                                      "lengths array<long>, words binary, codes binary")


def _split(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a pair's context and successor."""
    return pairs >> np.uint64(PAIR_BITS), pairs & np.uint64((1 << PAIR_BITS) - 1)


class Block:
    """The distinct words and word pairs of a block, with their counts in training texts."""

    def __init__(self, row: pd.Series):
        self.words, codes = _numbers(row["words"], np.uint64), _numbers(row["codes"], np.uint32).astype(np.int64)
        self.codes, self.lengths = codes, np.asarray(row["lengths"])
        learned = np.repeat(np.asarray(row["learn"], bool), self.lengths)
        self.word_counts = np.bincount(codes[learned], minlength=len(self.words))
        end = np.searchsorted(self.words, hashed([END])[0])
        before = np.concatenate(([end], codes[:-1]))  # each text starts after the end of one
        short = self.words >> np.uint64(64 - PAIR_BITS)
        pairs = (short[before] << np.uint64(PAIR_BITS)) | short[codes]
        self.before = before
        self.pairs, self.pair_codes = np.unique(pairs, return_inverse=True)
        self.pair_counts = np.bincount(self.pair_codes[learned], minlength=len(self.pairs))

    def shards(self, keys: np.ndarray, n: int) -> np.ndarray:
        """The shard of each key, by a hash of it."""
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(n)


def _answers(blocks: DataFrame, shards: int) -> DataFrame:
    """(block, shard, pairs, values, ...): total counts of words, codes of pairs, in order of the question."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                b = Block(row)
                for pairs, keys, counts in ((False, b.words, b.word_counts), (True, b.pairs, b.pair_counts)):
                    shard = b.shards(keys, shards)
                    for s in np.unique(shard):
                        own = shard == s
                        yield pd.DataFrame({"shard": [int(s)], "pairs": [pairs], "block": [row["block"]],
                                            "keys": [_planes(keys[own])],
                                            "counts": [_planes(counts[own].astype(np.uint32))]})

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        keys = [_numbers(k, np.uint64) for k in group["keys"]]
        known, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, np.concatenate([_numbers(c, np.uint32) for c in group["counts"]]), len(known))
        out = group[["block", "shard", "pairs"]].assign(known=0, least=0.0, step=0.0)
        if not group["pairs"].iloc[0]:
            total = total.astype(np.uint64)
            parts = np.split(total[place], np.cumsum(list(map(len, keys)))[:-1])
            out["values"] = [_planes(p) for p in parts]
            out.iloc[0, out.columns.get_loc("known")] = int((total > 0).sum())
            return out
        seen = total > 0
        trie = Trie(*_split(known[seen]), total[seen])
        codes = trie.find(*_split(known))[place]  # each distinct pair is searched once
        out["values"] = [part.tobytes() for part in np.split(codes, np.cumsum(list(map(len, keys)))[:-1])]
        return out.assign(least=trie.least, step=trie.step)

    questions = blocks.mapInPandas(ask, "shard int, pairs boolean, block long, keys binary, counts binary")
    return questions.groupBy("shard", "pairs").applyInPandas(
        answer, "block long, shard int, pairs boolean, known long, least double, step double, values binary")


def score_documents(docs: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every whole text.

    The model learns from the rows that pass ``learn_from``. Tokens are the
    words, A-Z in lower case, and an end. ``n_known`` counts those that occur in
    training, ``base_score`` is the log10 probability by word frequencies with
    0.1 added to each count, ``score`` that by the model. A null or empty text
    has one token, the end. Repeated rows count and are scored each; without a
    training row nothing is known and both scores are 0.
    """
    kind = dict(docs.dtypes)[doc_id]
    blocks = stored(_blocks(docs, doc_id, text, learn_from), "text-blocks")
    shards = max(1, -(-blocks.count() // BLOCKS_PER_SHARD))
    answers = stored(_answers(blocks, shards), "text-block-answers")
    v = answers.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    per_text = F.arrays_zip("learn", "lengths")
    n = blocks.select(F.explode(per_text).alias("t")).where("t.learn").agg(
        F.coalesce(F.sum("t.lengths"), F.lit(0))).first()[0]

    def score(key: tuple, block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        b = Block(block.iloc[0])
        counts, joint = np.zeros(len(b.words)), np.zeros(len(b.pairs))
        word_shards, pair_shards = b.shards(b.words, shards), b.shards(b.pairs, shards)
        for r in replies.itertuples():
            if r.pairs:
                codes = np.frombuffer(r.values, np.uint8)
                joint[pair_shards == r.shard] = np.where(codes > 0, np.exp(r.least + (codes - 1.0) * r.step), 0.0)
            else:
                counts[word_shards == r.shard] = _numbers(r.values, np.uint64)
        starts = np.concatenate(([0], np.cumsum(b.lengths)[:-1]))
        known = counts > 0
        if n:
            base = np.log10((counts + 0.1) / (n + 0.1 * (v + 1)))
            single = np.where(known, counts - DISCOUNT, DISCOUNT * v) / n
            own, context = single[b.codes], counts[b.before]
            weight = WEIGHT * np.maximum(context, 1) ** GROWTH
            own = np.log10((np.minimum(joint[b.pair_codes], context) + weight * own) / (context + weight))
        else:
            base, own = counts, np.zeros(len(b.codes))
        sums = [np.add.reduceat(x, starts) for x in (known[b.codes].astype(np.int64), base[b.codes], own)]
        return pd.DataFrame({"id": block["ids"].iloc[0], "n_tokens": b.lengths, "n_known": sums[0],
                             "train_tokens": n, "base_score": sums[1], "score": sums[2]})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).withColumnRenamed("id", doc_id)
