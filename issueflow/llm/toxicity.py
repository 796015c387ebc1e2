"""Toxicity classifier learned from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: there are no confirmed clean
examples. The unlabelled texts hold toxic ones in a known share, the class
prior, so the risk of calling a clean text toxic is estimated from them minus
what the toxic ones among them contribute. That difference cannot truly be
negative; where it is estimated below zero, the fit has gone too far, and the
step is taken back.

Features are the words of a text and the 4-letter sequences within them,
hashed. Spark counts on how many toxic and unlabelled texts each one occurs,
and only those that are clearly more frequent in one of the two go on to the
classifier, so the driver only ever holds a bounded number of short lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issueflow.llm.texts import map_texts, stored, words_of

SLOTS = 1 << 22
WORDS_KEPT = 200_000


def features(word: bytes) -> list[int]:
    """Hashed features of a word: itself and its 4-letter sequences, ends marked."""
    marked = b"^" + word + b"$"
    parts = {marked, *(marked[i:i + 4] for i in range(len(marked) - 3))}
    return [xxhash.xxh3_64_intdigest(p) % SLOTS for p in parts]


def present(text: str, known: dict[bytes, tuple[int, ...]], wanted: dict[int, int]) -> list[int]:
    """Numbers of the wanted features in a text; ``known`` remembers those of words."""
    found: set[int] = set()
    for word in set(words_of(text)):
        got = known.get(word)
        if got is None:
            if len(known) >= WORDS_KEPT:
                known.clear()
            got = known[word] = tuple(wanted[f] for f in features(word) if f in wanted)
        if got:
            found.update(got)
    return sorted(found)


@dataclass
class Model:
    """A linear classifier over chosen features; ``numbers`` maps a hash to its weight's place."""

    numbers: dict[int, int]
    weights: np.ndarray
    bias: float
    known: dict[bytes, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def score(self, text: str) -> float:
        """Probability that the text is toxic."""
        total = self.bias + float(self.weights[present(text, self.known, self.numbers)].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}


def fit_nnpu(rows: list[list[int]], positive: np.ndarray, n_features: int, prior: float,
             rounds: int = 400, rate: float = 0.05, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    ``rows`` lists the features of each text; those not ``positive`` are
    unlabelled. Logistic loss, gradient steps with Adam over all rows.
    """
    column = np.array([f for row in rows for f in row], np.int64)
    row_of = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    n_pos, n_rest = max(positive.sum(), 1), max((~positive).sum(), 1)
    w, m, v = (np.zeros(n_features + 1) for _ in range(3))
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, rounds + 1):
        z = np.bincount(row_of, w[column], len(rows)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)
        clean_risk = as_clean[~positive].sum() / n_rest - prior * as_clean[positive].sum() / n_pos
        toward_clean = np.where(positive, -prior * p / n_pos, p / n_rest)
        if clean_risk >= 0:
            slope = toward_clean + np.where(positive, -prior * (1 - p) / n_pos, 0.0)
        else:
            slope = -toward_clean
        g = np.append(np.bincount(column, slope[row_of], n_features), slope.sum())
        g[:-1] += penalty * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, doc_id: str = "doc_id",
          text: str = "text", toxic: str = "toxic", max_examples: int = 20_000,
          max_features: int = 50_000, seed: int = 7) -> Model:
    """Fit the classifier on documents whose id passes ``learn_from``.

    Confirmed examples are the documents with ``toxic`` = 1 in ``labels``;
    unlabelled ones are drawn from all documents. Of either at most about
    ``max_examples`` are used, drawn by a hash of the id. The class prior is the
    share of toxic rows among the labels learned from. Ids serve only to draw
    and to match rows, never as features. Without a toxic example the model
    calls every text clean.
    """
    known = labels.where(learn_from & F.col(toxic).isNotNull()).select(doc_id, toxic)
    n_labels, n_toxic = known.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col(toxic) == 1, 1).otherwise(0)), F.lit(0))).first()
    n_docs = docs.count()
    if not n_toxic or not n_docs:
        return Model({}, np.zeros(0), -10.0)
    prior = min(max(n_toxic / n_labels, 0.001), 0.5)

    def drawn(total: int, salt: int) -> Column:
        share = min(1.0, max_examples / total)
        return F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed + salt)), F.lit(1 << 20)) < int(share * (1 << 20))

    # at most about max_examples ids of eight bytes, so every executor can hold them
    confirmed = F.broadcast(known.where((F.col(toxic) == 1) & drawn(n_toxic, 0)).select(doc_id).distinct())
    chosen = docs.where(learn_from).select(doc_id, text)
    examples = (chosen.join(confirmed, doc_id, "left_semi").withColumn("positive", F.lit(True))
                .unionByName(chosen.where(drawn(n_docs, 1)).withColumn("positive", F.lit(False))))
    examples = stored(examples.select(F.col(text).alias("text"), "positive"), "toxicity-examples")

    def hashes(texts: list[str]) -> list[pa.Array]:
        rows = [sorted({f for word in set(words_of(t)) for f in features(word)}) for t in texts]
        return [pa.array(rows, pa.list_(pa.int32()))]

    n_pos = examples.where("positive").count()
    n_rest = examples.where("not positive").count()
    if not n_pos or not n_rest:
        return Model({}, np.zeros(0), -10.0)
    in_toxic, in_rest = F.col("toxic") / n_pos, F.col("rest") / n_rest
    pooled = (F.col("toxic") + F.col("rest")) / (n_pos + n_rest)
    surplus = (in_toxic - in_rest) / F.sqrt(pooled * (1.0001 - pooled) * (1 / n_pos + 1 / n_rest))
    picked = (map_texts(examples, "text", ["positive"], hashes, "features array<int>")
              .select("positive", F.explode("features").alias("feature"))
              .groupBy("feature").agg(F.count_if("positive").alias("toxic"),
                                      F.count_if(~F.col("positive")).alias("rest"))
              .where((F.abs(surplus) > 5) & (F.col("toxic") + F.col("rest") >= 5)).orderBy(F.abs(surplus).desc(), "feature")
              .limit(max_features).select("feature").toPandas())
    numbers = {int(f): i for i, f in enumerate(picked["feature"])}

    def wanted(texts: list[str]) -> list[pa.Array]:
        seen: dict[bytes, tuple[int, ...]] = {}
        return [pa.array([present(t, seen, numbers) for t in texts], pa.list_(pa.int32()))]

    rows = map_texts(examples, "text", ["positive"], wanted, "features array<int>").toPandas()
    weights, bias = fit_nnpu([list(r) for r in rows["features"]],
                             rows["positive"].to_numpy(bool), len(numbers), prior)
    return Model(numbers, weights, bias)


def score_documents(docs: DataFrame, model: Model, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(doc_id, score, predicted) of every whole text; predicted is 1 from a score of 0.5.

    A null or empty text has the score of one without any telling feature.
    Repeated rows are scored each; other columns are ignored. The model holds
    at most ``max_features`` weights, so it can be broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str]) -> list[pa.Array]:
        scores = [shared.value.score(t) for t in texts]
        return [pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())]

    return map_texts(docs, text, [doc_id], compute, "score double, predicted int")
