"""Secrets, benchmark items and archives on small made-up rows, against plain Python searches."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from issueflow.llm import captures, decontamination, personal_data, secrets
from issueflow.session import new_run_dir


def digest(spans):
    """The digest of (kind number, kind, start, end) by start, then kind."""
    ordered = sorted(spans, key=lambda s: (s[2], s[0]))
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for _, k, a, b in ordered).encode()).hexdigest()


def plain_secrets(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.I | re.A)
    found = [(0, "assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(1, "access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return found + [(2, "hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]


def luhn(digits):
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def plain_personal_data(text):
    found = [(0, "email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, "ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub("[^0-9]", "", m[0])
        found += [(2, "card", *m.span())] if 12 <= len(d) <= 19 and luhn(d) else []
    return found + [(3, "phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


@pytest.fixture(scope="module")
def marked(spark):
    # made-up credentials, addresses and numbers, glued together at random
    parts = ["password", "API_KEY", "token", '"', "'", " ", "  ", "=", ":", "AKIA", "Z9Q8" * 4, "0123456789abcdef", "ab12", "é",
             "\U0001f600", "\n", "x.y@mail.example.org", "a@b", "10.0.0.1", "300.1.2.3.4", "4111 1111 1111 1111", "+1 (200) 555-0199", "7", "-"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [texts[1], texts[1], None, "", "word " * 60_000 + "secret=abcdefabcdef0123"]
    rows = [(i, t, "one" if i % 3 else None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, source string, digest string, kind string")


@pytest.mark.parametrize(("find", "plain", "names"), [
    (lambda d: secrets.find_secrets(d, "source", "source"), plain_secrets, ("assign", "access", "hex")),
    (personal_data.find_personal_data, plain_personal_data, ("email", "ip", "card", "phone"))], ids=["secrets", "personal"])
def test_spans_equal_a_plain_search(marked, find, plain, names):
    texts = {r["doc_id"]: r["text"] or "" for r in marked.collect()}
    got = find(marked).collect()
    assert sorted(r["doc_id"] for r in got) == sorted([*texts, 2])
    for r in got:
        spans = plain(texts[r["doc_id"]])
        assert [r[f"n_{n}"] for n in names] == [sum(s[1] == n for s in spans) for n in names], texts[r["doc_id"]][:200]
        assert r["base_sha256"] == digest(spans)
    assert find(marked.limit(0)).count() == 0


def test_contained_items_equal_a_plain_search(spark):
    rng = random.Random(4)
    item_words = [[f"w{rng.randrange(60)}" for _ in range(n)] for n in (1, 2, 3, 4, 5, 6, 9, 14, 30, 80) for _ in range(3)]
    docs = []
    for _ in range(150):
        item = list(rng.choice(item_words))
        if rng.random() < 0.5:
            item[rng.randrange(len(item))] = "changed"
        filler = [f"f{rng.randrange(900)}" for _ in range(rng.randrange(60))]
        docs.append(filler[:7] + item + filler[7:])
    docs += [[], docs[0], docs[0] * 500]

    def shingles(words, n):
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}

    want = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(item_words):
            own = shingles(item, min(5, len(item)))
            share = len(own & shingles(doc, min(5, len(item)))) / len(own)
            if share >= 0.8:
                want[d, i] = (len(own), share)
    rows = [(d, " ".join(doc).upper(), 1) for d, doc in enumerate(docs)] + [(None, "w1", 1), (900, None, 1)]
    items = [(i, "\t".join(item), "x") for i, item in enumerate(item_words)] + [(0, item_words[0][0], "x"), (99, "", "x"), (98, None, "x")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, words int")
    tests = spark.createDataFrame(items, "item_id long, text string, h string")
    got = decontamination.contained_items(texts, tests).collect()
    assert {(r[0], r[1]): (r[2], pytest.approx(r[3])) for r in got} == want and len(got) == len(want) > 60
    assert decontamination.contained_items(texts.limit(0), tests).count() == 0
    assert decontamination.contained_items(texts, tests.limit(0)).count() == 0


def test_archives_of_long_pages_hold_few_of_them(spark, monkeypatch):
    monkeypatch.setattr(captures, "FILE_BYTES", 6 << 20)
    monkeypatch.setattr(captures, "RANGE_ENTRIES", 5)
    rng = random.Random(1)
    long = ["".join(rng.choices("ab é\r\n", k=3_000_000)) for _ in range(3)]
    pages = [*long, long[0], None, "", "short", "short", "é" * 499, "é" * 500, "é" * 500]
    rows = [(i, None if i == 4 else f"http://a.example/{i % 2}", None if i == 5 else 7, t) for i, t in enumerate(pages)]
    table = spark.createDataFrame(rows, "id long, url string, at long, html string").withColumn("at", F.timestamp_seconds("at"))
    path = new_run_dir(spark, "archive-test")
    captures.write_archives(table.coalesce(1), path, "id", "url", "at", "html")
    got = captures.merged_index(spark, path).collect()
    held = {int(r["capture_id"]): r for r in got}
    assert len(got) == len(pages) and [r[:3] for r in got] == sorted(r[:3] for r in got)
    assert max(sum(held[i]["archive"] == held[j]["archive"] for j in held) for i in held) <= 7
    for i, text in enumerate(pages):
        body = (text or "").encode()
        last = max(j for j, t in enumerate(pages) if (t or "").encode() == body)
        refers = str(last) if len(body) >= 1000 and last != i else None
        assert (held[i]["payload_bytes"], held[i]["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        assert (held[i]["refers_to"], held[i]["record_type"]) == (refers, "revisit" if refers else "response")
    empty = new_run_dir(spark, "archive-test")
    captures.write_archives(table.limit(0), empty, "id", "url", "at", "html")
    assert captures.merged_index(spark, empty).count() == 0
