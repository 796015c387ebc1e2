"""Collocations, periodic runs and fingerprint groups against plain computations of the same results."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from issueflow.llm import collocations, periodic_runs, simhash


def all_runs(words):
    """Every run by trying each period, the smallest first."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        equal = [i >= q and words[i] == words[i - q] for i in range(len(words))] + [False]
        start = None
        for i, e in enumerate(equal):
            if e and start is None:
                start = i
            elif not e and start is not None:
                if i - start + q >= max(6, 4 * q):
                    found.setdefault((start - q, i - start + q), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng):
    words, letters = [], "abcde"[:rng.choice([1, 2, 3, 5])]
    for _ in range(rng.randrange(8)):
        part = rng.choices(letters, k=rng.randrange(1, 12))
        words += (part * 40)[:rng.randrange(1, 90)] if rng.random() < 0.6 else part
    return words


def test_runs_are_the_same_however_many_words_come_at_a_time():
    rng = random.Random(1)
    texts = [repetitive(rng) for _ in range(300)]
    assert periodic_runs.runs_of([[w.encode() for w in t] for t in texts]) == [all_runs(t) for t in texts]
    for text in texts[:100]:
        catchers, at = periodic_runs.Catchers(len(text)), 0
        while at < len(text):
            step = rng.choice([1, 1, 2, 7, 30])
            catchers.append(np.array([ord(w) for w in text[at:at + step]]))
            at += step
        assert catchers.runs() == all_runs(text)


def test_run_report(spark):
    texts = {1: "so " * 7 + "it goes", 2: None, 3: "", 4: "a b a b a b a b\nA b", 5: "x x " * 6, 6: "one two", 7: "one two"}
    docs = spark.createDataFrame([(i, t, "made up", 0) for i, t in texts.items()],
                                 "doc_id long, text string, runs string, n_runs int")
    got = {r["doc_id"]: r for r in periodic_runs.run_report(docs).collect()}
    assert len(got) == len(texts)
    for i, t in texts.items():
        words = (t or "").encode().split()
        runs = all_runs(words)
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in runs)]
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert tuple(got[i])[1:5] == (len(runs), *longest)
        assert got[i]["exponent_milli"] == (1000 * longest[1] // longest[2] if runs else None)
        assert got[i]["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        assert got[i]["collapsed_sha256"] == hashlib.sha256(b" ".join(kept)).hexdigest()
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def plain_collocations(rows, least, longest, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:j]) for i in range(len(words))
                          for j in range(i + 1, min(len(words), i + longest) + 1))
    chosen = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inner = {(p[0], *p[i:j]) for p, a in chosen.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    out = []
    for p, a in chosen.items():
        if p not in inner:
            n = total[p[0]]
            score, k = min((1000 * a * n // (counts[p[:k]] * counts[(p[0], *p[k:])]), k) for k in range(2, len(p)))
            out.append((p[0], " ".join(p[1:]), a, counts[p[:k]], counts[(p[0], *p[k:])], n, score))
    ranked = []
    for lang in total:
        best = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:top]
        ranked += [(lang, i, *r[1:]) for i, r in enumerate(best, 1)]
    return sorted(ranked)


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations(spark, top):
    rng = random.Random(4)
    words = ["New", "york", "the", "of", "été", "a", " ", "zz", "City"]
    rows = [(rng.choice(["en", "fr", None]), "".join(
        rng.choice(words[:k]) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n"]) for _ in range(rng.randrange(60))))
        for k in (3, 5, 9) for _ in range(80)]
    rows += [("en", "one phrase that never changes, "), ("en", "one phrase that never changes")] * 9 + [("fr", None), ("de", "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=12, top=top).collect())
    assert got == plain_collocations(rows, 12, 5, top)
    assert any(r[2] == "one phrase that never changes" for r in got) or top == 7


def test_words_that_are_names_of_languages_count_in_their_own_language(spark):
    rows = [("en", "es es la es, a en")] * 9 + [("es", "en en la en, a es es")] * 7 + [("es", "en"), ("en", "es")] * 5
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=5).collect())
    assert got == plain_collocations(rows, 5, 5, 2000)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def plain_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest id reachable, by following links until nothing changes."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            least = min(root[j] for j, b in prints.items() if (a ^ b).bit_count() <= 2)
            changed, root[i] = changed or least != root[i], least
    return root


def test_fingerprint_groups(spark):
    rng = random.Random(6)
    words = [a + b for a in "kmrst" for b in ("na", "so", "TI", "ve", "é")]
    texts = {i: " ".join(rng.choices(words, k=400)) for i in range(20, 50)}
    for i in range(50, 110):  # near copies of made-up texts
        changed = texts[20 + i % 7].split()
        changed[rng.randrange(400)] = "other"
        texts[i] = " ".join(changed)
    texts |= {1: None, 2: " ", 3: "", 4: "one", 5: "ONE", 6: texts[33]}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "one", "x")],
                                 "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.similar_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    roots = plain_groups(prints)
    assert got == {i: (f"{p:016x}", roots[i]) for i, p in prints.items()}
    assert len(set(roots.values())) < len(set(prints.values())) < len(texts)
    assert simhash.similar_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("long_list", [512, 3])
def test_links_lose_none(spark, monkeypatch, long_list):
    monkeypatch.setattr(simhash, "LONG_LIST", long_list)
    rng = random.Random(7)
    prints = {i: rng.getrandbits(64) for i in range(40)}
    for i in range(40, 300):
        p = prints[rng.randrange(i)]
        for _ in range(rng.choice([1, 2, 2, 3])):
            p ^= 1 << rng.randrange(64)
        prints[i] = p
    prints = {min(i for i in prints if prints[i] == p): p for p in set(prints.values())}
    rows = [(i, p - (p >> 63 << 64)) for i, p in prints.items()]
    links = simhash.links(spark.createDataFrame(rows, "member long, fingerprint long")).where(F.col("src") != F.col("dst")).collect()
    root = {i: i for i in prints}
    for _ in range(len(prints)):
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    assert root == plain_groups(prints)
