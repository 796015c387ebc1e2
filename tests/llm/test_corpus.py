"""The corpus operators on small made-up rows, against plain computations of the same results."""

import base64
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from issueflow.llm import (
    byte_bpe,
    captures,
    decontamination,
    fingerprints,
    jaccard_join,
    line_chunks,
    lm_scoring,
    personal_data,
    secrets,
    toxicity,
)
from issueflow.llm.ngram_trie import Rising, Trie
from issueflow.session import new_run_dir


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [a + b for a in ("ka", "lo", "mi", "ru", "té") for b in ("na", "so", "ti", "ve", "zu", "")]
    made = [" ".join(rng.choices(words, k=n)) + "." for n in (40, 60, 80, 200, 3000)]
    near = made[3].split(" ")
    near[100] = "changed"
    return {i: t for i, t in enumerate(
        [*made, made[1], " ".join(near), None, "", " ", "one", "one", "\U0001f600 two\n\nthree"], 1)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "made up", i % 3) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n int")


def test_similarity_classes(docs, texts):
    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    want = {}
    for i, s in sets.items():  # no chains of links among these texts
        like = [j for j, o in sets.items() if s and o and 100 * len(s & o) >= 90 * len(s | o)]
        want[i] = (len(s), min([i, *like]))
    got = {r[0]: tuple(r[1:]) for r in jaccard_join.similarity_classes(docs).collect()}
    assert got == want and got[7][1] == 4 and got[6][1] == 2
    assert jaccard_join.similarity_classes(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("words", "percent", "limit"), [(3, 90, None), (3, 90, 60), (5, 80, None), (2, 80, 25)])
def test_no_link_is_lost(spark, monkeypatch, words, percent, limit):
    if limit:  # so that sets up to this size are joined by enumerated pairs
        monkeypatch.setattr(jaccard_join, "boundary", lambda sets, percent: limit)
    rng = random.Random(percent + words)
    made = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in (4, 15, 22, 25, 30, 45, 60, 90, 200, 400) for _ in range(3)]
    common = [f"c{i}" for i in range(12)]
    for _ in range(170):
        text = list(rng.choice(made))
        for _ in range(rng.choice([1, 1, 2, 4])):
            at = rng.randrange(len(text))
            text[at:at + rng.choice([0, 1])] = rng.choice([[f"x{rng.randrange(99)}"], [], common])
        made.append(text)
    sets = [{tuple(t[k:k + words]) for k in range(max(1, len(t) - words + 1))} if t else set() for t in made]
    root = list(range(len(made)))
    like = [(i, j) for j in range(len(sets)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0]
    for _ in made:
        for i, j in like:
            root[i] = root[j] = min(root[i], root[j])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(made)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.similarity_classes(docs, words=words, percent=percent).collect()}
    assert [got[i] for i in range(len(made))] == root and len(set(root)) < len(made) - 20


def test_linked_follows_chains():
    sets = [np.arange(k, k + 40, dtype=np.uint64) for k in range(0, 12, 2)] + [np.arange(900, 940, dtype=np.uint64)]
    members = np.array([10, 11, 12, 13, 14, 15, 3])
    assert list(jaccard_join.linked(members, sets, 90)) == [10] * 6 + [3]


def test_sets_that_only_share_a_passage_are_not_grouped(spark, monkeypatch):
    seen, verified = [], jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", lambda docs, groups, *a: seen.append(
        {r["member"] for r in groups.collect()}) or verified(docs, groups, *a))
    passage = [f"c{i}" for i in range(40)]
    made = [[*passage, *(f"w{i}x{j}" for j in range(60))] for i in range(30)]
    made.append([*made[4][:-1], "changed"])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(made)], "doc_id long, text string")
    # nothing is rare, so that every entry may come from the passage
    monkeypatch.setattr(jaccard_join, "commonness", lambda h, filters: np.zeros(len(h), np.int8))
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.similarity_classes(docs).collect()}
    assert got == {i: i for i in range(30)} | {30: 4}
    assert seen == [{4, 30}]


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Plain merging: the adjacent pair of the lowest rank first, of equal ones the leftmost."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        i = min(found)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


@pytest.mark.parametrize("seed", range(6))
def test_bpe_round_trip_equals_plain_merging(seed):
    rng = random.Random(seed)
    pieces = [bytes([i]) for i in range(256)]
    for _ in range(12 * seed + 8):  # each token joins two earlier ones, as in any learned vocabulary
        text = "".join(rng.choices("ther é", k=200)).encode()
        ranks = {p: i for i, p in enumerate(pieces)}
        ids = merged(text, ranks)
        i = rng.randrange(len(ids) - 1)
        pieces.append(pieces[ids[i]] + pieces[ids[i + 1]])
    machine = byte_bpe.transducer(b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces)))
    for _ in range(300):
        text = "".join(rng.choices("ther é\n漢  ", k=rng.randrange(40)))
        want = [i for piece in machine.find(text) for i in merged(piece.encode(), machine.ranks)]
        ids = machine.encode(text).tolist()
        assert ids == want and machine.decode_bytes(ids) == text.encode()
        assert "".join(machine.decode_stream(ids)) == "".join(machine.decode_stream(ids, 7)) == text


def test_documents_are_encoded_and_decoded(spark, docs, texts, tmp_path):
    vocabulary = tmp_path / "vocabulary"
    pieces = [bytes([i]) for i in range(256)] + [b"ka", b" ka", b"na", b"kana", b" kana"]
    vocabulary.write_bytes(b"\n".join(base64.b64encode(p) + b" %d" % i for i, p in enumerate(pieces)))
    machine = byte_bpe.transducer(vocabulary.read_bytes())
    encoded = {r["doc_id"]: r for r in byte_bpe.encode_documents(docs, str(vocabulary)).collect()}
    digests = {r["doc_id"]: r for r in byte_bpe.round_trip_digests(docs, str(vocabulary)).collect()}
    assert set(encoded) == set(digests) == set(texts)
    for i, t in texts.items():
        ids = [k for piece in machine.find(t or "") for k in merged(piece.encode(), machine.ranks)]
        assert encoded[i]["token_ids"] == ids and encoded[i]["n_tokens"] == digests[i]["n_tokens"] == len(ids)
        assert digests[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()
    assert byte_bpe.encode_documents(docs.limit(0), str(vocabulary)).count() == 0


def test_forgetting_states_changes_nothing(monkeypatch):
    pieces = [bytes([i]) for i in range(256)] + [b"th", b"the", b"er", b"ther"]
    machine = byte_bpe.Transducer({p: i for i, p in enumerate(pieces)})
    monkeypatch.setattr(byte_bpe, "MAX_STATES", 3)
    monkeypatch.setattr(byte_bpe, "MAX_WORDS", 2)
    text = " ".join("ther there the rather other".split() * 3)
    assert machine.encode(text).tolist() == [i for p in machine.find(text) for i in merged(p.encode(), machine.ranks)]


def test_fingerprints_estimate_containment(texts):
    part, whole = fingerprints.fingerprint(" ".join(texts[5].split()[:1500])), fingerprints.fingerprint(texts[5])
    assert fingerprints.containment(part, whole) == 1.0
    assert 0.4 < fingerprints.likeness(part, whole) < 0.6
    assert fingerprints.likeness("a:", "b:") == 0.0


def test_short_texts_are_recognised_after_an_edit():
    rng = random.Random(5)
    known = 0
    for _ in range(200):
        words = [f"w{rng.randrange(10**6)}" for _ in range(20)]
        edited = [*words[:12], "changed", *words[13:]]
        known += fingerprints.likeness(*(fingerprints.fingerprint(" ".join(w)) for w in (words, edited))) > 0
    assert known >= 195


def test_trie_finds_its_pairs():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 40, 5000).astype(np.uint64))
    assert (Rising(keys).values() == keys).all()
    context, successor = keys >> np.uint64(30), keys & np.uint64((1 << 30) - 1)
    trie = Trie(context, successor, np.arange(1, len(keys) + 1))
    found = trie.probability(trie.find(context, successor))
    assert (np.abs(np.log(found / np.arange(1, len(keys) + 1))) < 0.03).all()
    assert not trie.find(context, successor + np.uint64(1)).any()


def test_language_model_scores(docs, texts):
    got = {r["doc_id"]: r for r in lm_scoring.score_documents(docs, F.col("doc_id") != 3).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in texts.items()}
    learned = [w for i, t in tokens.items() if i != 3 for w in t]
    for i, t in tokens.items():
        base = sum(np.log10((learned.count(w) + 0.1) / (len(learned) + 0.1 * (len(set(learned)) + 1))) for w in t)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(t), sum(w in learned for w in t))
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0


def test_secrets_and_personal_data(spark):
    # made-up credentials and addresses
    key = "AKIA" + "Z9" * 8
    rows = [(1, f"é password = abcdef123456 and {key}", "a"), (2, f"{key} 0123456789abcdef0", "b"), (3, None, "b"),
            (4, "mail x.y@mail.example.org, 10.0.0.1 or 300.1.1.1, +1 (200) 555-0199 or 4111 1111 1111 1111", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in secrets.find_secrets(docs, "source", "source").collect()}
    assert got[1]["spans"] == "assign:2:25,access:30:50" and got[1]["n_shared"] == 1 and got[1]["n_owned"] == 1
    assert got[2]["spans"] == "access:0:20,hex:21:38" and got[3]["spans"] == ""
    assert got[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert found[4]["spans"].startswith("email:5:25,ip:27:35,phone:50:67") and found[4]["n_card"] == 1


def test_secrets_copied_by_one_owner_show(spark):
    key, other = "AKIA" + "Q7" * 8, "AKIA" + "X5" * 8  # made-up credentials
    rows = [(1, f"{key} {other}", "a/x", "a"), (2, key, "a/y", "a"), (3, key, "a/z", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repository string, owner string")
    got = {r["doc_id"]: r for r in secrets.find_secrets(docs, "repository", "owner").collect()}
    assert got[1]["repositories"] == "3,1" and got[2]["repositories"] == "3" and got[1]["n_owned"] == 2


def test_words_before_spaced_phone_numbers_are_trusted(spark):
    # made-up numbers; the last one has no known form
    rows = [(i, f"please call +1 (017) 555-77{i:02d} now") for i in range(12)] + [(12, "please call 017/555/7799 now")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r["doc_id"]: r["spans"] for r in found}
    assert spans[0] == "phone:12:29" and spans[12] == "context:12:24"


def test_trust_follows_chains_to_their_end(spark):
    # made-up identifiers: each word shares the unknown ones of the word before it
    ends = [0, 2500, 3100, 3240, 3270, 3276, 3277]
    rows = [(f"word{k}", f"id{i}", 3 if k == 0 and i < ends[1] else None)
            for k in range(5) for i in range(ends[k], ends[k + 2])]
    trusted = personal_data._bootstrapped(spark.createDataFrame(rows, "pattern string, token string, kind int"))
    assert {r["pattern"] for r in trusted.collect()} == {f"word{k}" for k in range(5)}


def test_benchmark_items_and_repeated_passages(spark, texts):
    item = "a few words, that form a test item. Nobody else would put them, in this order at all."
    rows = [(1, texts[4] + " " + item), (2, item), (3, texts[5]), (4, None), (5, texts[3] + " " + item + " Then more.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    got = decontamination.contained_items(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 7), (2, 7), (5, 7)}
    cut = {r["doc_id"]: r for r in line_chunks.remove_repeated_runs(
        spark.createDataFrame([(1, texts[4] * 1 + "\n" + item * 3), (2, "New. " + item * 3), (3, None)],
                              "doc_id long, text string")).collect()}
    assert cut[1]["n_removed"] == 0 and cut[2]["n_removed"] > 0 and cut[3]["text"] is None


def test_repeated_passage_without_marks_goes(spark, texts):
    passage = " ".join(f"word{i} of" if i % 2 else f"word{i}" for i in range(60))  # made up
    rows = [(1, f"First one. {passage} ends"), (2, f"Another start here\n{passage} goes on.")]
    got = line_chunks.remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    cut = {r["doc_id"]: r for r in got}
    assert cut[1]["text"] == rows[0][1] and cut[2]["n_removed"] == 1
    assert cut[2]["text"].startswith("Another start here") and cut[2]["text"].endswith("goes on.")
    assert len(cut[2]["text"].split()) < 15


def test_passages_of_equal_hash_are_compared_by_their_bytes(spark, monkeypatch):
    monkeypatch.setattr(line_chunks.F, "xxhash64", lambda *columns: F.lit(7).cast("long"))
    first, second, third = (" ".join(f"{name}{i} of" for i in range(20)) for name in ("word", "term", "name"))  # made up
    rows = [(1, first), (2, second), (3, f"{third} {second}"), (4, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"].strip() for r in line_chunks.remove_repeated_runs(docs).collect()}
    assert got == {1: first, 2: second, 3: third, 4: ""}


def test_exact_copies_go_whole(spark, texts):
    rows = [(1, texts[4]), (2, texts[4]), (3, "Short, but whole."), (4, "Short, but whole."), (5, ""), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {1: texts[4], 3: "Short, but whole.", 5: "", 6: None}


def test_toxicity_of_held_out_texts(spark, texts):
    rng = random.Random(2)
    clean = texts[5].split()
    rows = [(i, " ".join(rng.choices(clean, k=30) + (["vilethug"] if i % 8 == 0 else [])), int(i % 8 == 0))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0)
    scored = toxicity.score_documents(docs, model).join(docs, "doc_id").where("doc_id % 5 = 0").collect()
    assert sum(r["predicted"] == r["toxic"] for r in scored) >= 0.95 * len(scored)


def test_archives_come_back_in_order(spark):
    rows = [(i, f"http://www.b{i % 3}.example/x", "p" * 1200 if i % 2 else None) for i in range(9)]
    pages = spark.createDataFrame(rows, "id long, url string, html string").withColumn(
        "at", F.timestamp_seconds(F.col("id")))
    path = new_run_dir(spark, "archive-test")
    captures.write_archives(pages, path, "id", "url", "at", "html")
    got = captures.merged_index(spark, path).collect()
    assert [r[:3] for r in got] == sorted(r[:3] for r in got) and len(got) == 9
    assert {r["capture_id"]: r["refers_to"] for r in got if r["record_type"] == "revisit"} == {
        "1": "7", "3": "7", "5": "7"}
