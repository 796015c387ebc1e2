"""Issue summaries that share nearly all words.

Comparing every summary with every other is quadratic. But of two word sets
that are similar enough, each lacks few words of the other. So if both list
their words from the rarest to the most common, their first few words have two
in common. Word sets are therefore listed by every two of these first words, and
only sets in one list are compared. How many first words a set needs follows
from its size and the similarity. Long texts have too many pairs, but also rarer
words, and are listed by single ones.

Many unlike sets still meet in one list, and their number grows faster than the
documents. Each entry therefore carries a sketch of its whole set, 64 bits that
tell most unlike sets apart, and only the pairs that pass are given their words.

Equal word sets are compared once, whatever number of documents has them, and
sets of up to three words can only be similar enough if they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 3
MIN_SIMILARITY = 0.7
#: All pairs that are at least this similar are found, in hundredths.
FOUND_PERCENT = 80
#: Up to so many words a set is listed by pairs of words.
PAIRED_WORDS = 30


def word_set(text: Column) -> Column:
    """Distinct lower-cased tokens of ``text`` split on any (Unicode) white space."""
    tokens = F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\s+")
    return F.array_distinct(F.filter(tokens, lambda t: t != F.lit("")))


def jaccard(a: Column, b: Column) -> Column:
    common = F.array_size(F.array_intersect(a, b))
    return common / (F.array_size(a) + F.array_size(b) - common)


def sketch(words: Column) -> Column:
    """64 bits, each telling whether an odd number of the words fall on it.

    Each word that only one of two sets has changes one bit, so sketches never
    differ in more bits than the sets in words.
    """
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(w), F.lit(64)).cast("int"))))


def entries(sets: DataFrame, percent: int = FOUND_PERCENT) -> DataFrame:
    """(entry, set, n, sketch): the lists that each set is in, by hashes of its rarest words.

    A set of n words may lack ``spare`` of a similar one, so among the first
    spare + 2 words two are common to both, and among spare + 1 words one. Sets
    close below the size limit are listed both ways, so no pair across it is lost.
    """
    words = sets.select("set", F.size("words").alias("n"), F.explode("words").alias("word"))
    often = words.groupBy("word").agg(F.count(F.lit(1)).alias("often"))
    ordered = words.join(often, "word").groupBy("set", "n").agg(
        F.array_sort(F.collect_list(F.struct("often", "word"))).alias("w"))
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int")
    first = ordered.select("set", "n", F.slice(F.col("w.word"), F.lit(1), spare + 2).alias("first"),
                           sketch(F.col("w.word")).alias("sketch"))
    pairs = F.flatten(F.transform("first", lambda a, i: F.transform(
        F.slice("first", i + 2, F.size("first")), lambda b: F.xxhash64(a, b))))
    single = F.transform(F.slice("first", F.lit(1), F.size("first") - 1), lambda a: F.xxhash64(a))
    lists = F.concat(F.when(F.col("n") <= PAIRED_WORDS, pairs).otherwise(F.array()),
                     F.when(F.col("n") * 100 > PAIRED_WORDS * percent, single).otherwise(F.array()))
    return first.select("set", "n", "sketch", F.explode(lists).alias("entry"))


def candidates(sets: DataFrame, percent: int = FOUND_PERCENT, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(a, b) for sets that meet in a list and may be similar by their sizes and sketches; a below b."""
    listed = entries(sets.where(F.size("words") > MIN_WORDS), percent)
    n, m = F.col("one.n"), F.col("two.n")
    like_size = F.least(n, m) * 100 >= F.greatest(n, m) * percent
    # so many words may be in one of two similar sets alone; the small term is for rounding
    apart = (n + m) * (1 - min_similarity) / (1 + min_similarity) + 1e-6
    like_words = F.bit_count(F.col("one.sketch").bitwiseXOR(F.col("two.sketch"))) <= apart
    return listed.alias("one").join(listed.alias("two"), F.col("one.entry") == F.col("two.entry")).where(
        (F.col("one.set") < F.col("two.set")) & like_size & like_words).select(
        F.col("one.set").alias("a"), F.col("two.set").alias("b")).distinct()


def similar_sets(sets: DataFrame, percent: int = FOUND_PERCENT, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(a, b, similarity) for different word sets, of distinct (set, words) rows; each pair once, a below b."""
    met = candidates(sets, percent, min_similarity)
    a, b = (sets.select(F.col("set").alias(c), F.col("words").alias(f"words_{c}")) for c in "ab")
    compared = met.join(a, "a").join(b, "b").select("a", "b", jaccard(F.col("words_a"), F.col("words_b")).alias("similarity"))
    return compared.where(F.col("similarity") >= min_similarity)


def similar_pairs(docs: DataFrame, text_col: str = "summary", min_words: int = MIN_WORDS,
                  min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_a, doc_b, key_a, key_b, similarity) for documents with similar ``text_col``.

    ``docs`` holds doc_id, key and the text, one row per document. Pairs are
    ordered doc_a < doc_b and have exact word-set similarity of at least
    ``min_similarity``; those of 0.8 and more are all there.
    """
    named = docs.select("doc_id", "key", F.array_sort(word_set(F.col(text_col))).alias("words")).where(
        F.size("words") >= min_words).withColumn(
        "set", F.substring(F.unhex(F.sha2(F.array_join("words", " "), 256)), 1, 16)).checkpoint()  # read many times
    sets = named.groupBy("set").agg(F.first("words").alias("words"))
    members = named.select("set", "doc_id", "key")
    one, two = (members.select(F.col("set").alias(c), F.struct("doc_id", "key").alias(f"doc_{c}")) for c in "ab")
    equal = one.join(two, F.col("a") == F.col("b")).where("doc_a.doc_id < doc_b.doc_id").select(
        "doc_a", "doc_b", F.lit(1.0).alias("similarity"))
    similar = similar_sets(sets, min_similarity=min_similarity).join(one, "a").join(two, "b").select(
        "doc_a", "doc_b", "similarity")
    first = F.col("doc_a.doc_id") < F.col("doc_b.doc_id")
    both = equal.unionByName(similar).select(
        F.when(first, F.col("doc_a")).otherwise(F.col("doc_b")).alias("a"),
        F.when(first, F.col("doc_b")).otherwise(F.col("doc_a")).alias("b"), "similarity")
    return both.select(F.col("a.doc_id").alias("doc_a"), F.col("b.doc_id").alias("doc_b"),
                       F.col("a.key").alias("key_a"), F.col("b.key").alias("key_b"), "similarity")
