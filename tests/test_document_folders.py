"""Reading a document store from its folders, whatever the collections are called."""

import gzip

from issueflow.plans.extract_json import run_extract_json_job
from issueflow.sources.documents import scan_json_documents
from issueflow.sources.folders import documents_per_collection, list_collections, read_lines

NAMES = {"plain": "plain", "with space": "with space", "50%25 off": "50% off", "a%2Fb": "a/b", "zürich": "zürich",
         "a+b": "a+b", "collection=007": "007"}


def test_collections_come_from_folders(spark, tmp_path):
    store = tmp_path / "my store+1%41"
    for i, folder in enumerate(NAMES):
        (store / folder / "deeper").mkdir(parents=True)
        (store / folder / "one.json").write_bytes(f'{{"key":"A-{i}","x":" \x85"}}\r\n'.encode())
        (store / folder / "deeper" / "two.json.gz").write_bytes(gzip.compress(b'{"key":"B"}\rbroken\n\n{"key":null}'))
    (store / "empty").mkdir()
    (store / "_hidden").mkdir()
    lines = read_lines(spark, str(store))
    documents = scan_json_documents(lines)
    got = {(r["collection"], r["key"]) for r in documents.collect()}
    assert got == {(name, key) for i, name in enumerate(NAMES.values()) for key in (f"A-{i}", "B", None)}
    counts = {r["collection"]: r["documents"] for r in documents_per_collection(spark, str(store), documents).collect()}
    assert counts == dict.fromkeys(NAMES.values(), 3) | {"empty": 0}


def test_extract_runs_on_folders(spark, tmp_path):
    links = ",".join(['{"outwardIssue":{"key":"B-1"}}', '{"inwardIssue":{"key":"B-2"}}', "{}"])
    for name, n in (("one", 2), ("two", 1), ("none", 0)):
        (tmp_path / "store" / name).mkdir(parents=True)
        for i in range(n):
            (tmp_path / "store" / name / f"{i}.json").write_text(f'{{"key":"{name}-{i}","fields":{{"issuelinks":[{links}]}}}}')
    out = str(tmp_path / "out")
    store = str(tmp_path / "store")
    reports = run_extract_json_job(read_lines(spark, store), f"{out}/issues", f"{out}/links", f"{out}/bad",
                                   collections=list_collections(spark, store))
    figures = {(r["report"], r["value"]): (r["rank"], r["count"]) for r in reports["figures"].collect()}
    assert figures == {("rows", "issues"): (2, 3), ("rows", "links"): (1, 6), ("type", ""): (1, 3), ("status", ""): (1, 3),
                       ("link_type", "relates to"): (1, 6)}
    kept = {(r["collection"], r["rank"]): (r["kept"], r["key"]) for r in reports["kept_per_collection"].collect()}
    assert kept == {("one", 1): (2, "one-0"), ("one", 2): (2, "one-1"), ("two", 1): (1, "two-0"),
                    ("none", None): (0, None)}
