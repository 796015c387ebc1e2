"""Refreshing stored issues, comparing exports, blocked time and backlogs, against plain computations."""

import glob
import json
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from issueflow.functions.fields import EXPORT_COLUMNS
from issueflow.operators import timelines
from issueflow.operators.flatten import flatten_issues
from issueflow.operators.selection import look_up
from issueflow.plans import change_queries, load_queries, refresh
from issueflow.session import new_run_dir
from issueflow.sources import catalog as cat
from issueflow.sources.tables import issue_docs, read_table
from tests.conftest import assert_same_rows, duck


def table(spark, database, name):
    return sorted(map(repr, spark.table(cat.qualified(database, name)).collect()))


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    return issue_docs(spark, sf0001)


@pytest.fixture(scope="module")
def updates(spark, sf0001):
    return read_table(spark, sf0001, "issue_updates")


def latest(rows):
    """doc_id -> (run, line, collection) of the latest line that is a document with an id."""
    out = {}
    for r in rows:
        try:
            d = json.loads(r["line"])
        except ValueError:
            continue
        links = (d.get("fields") or {}).get("issuelinks") if isinstance(d, dict) else "none"
        if isinstance(d, dict) and isinstance(links, list | None) and isinstance((d.get("_id") or {}).get("$oid"), str):
            i = d["_id"]["$oid"]
            out[i] = max(out.get(i, (-1, "", "")), (r["run"], r["line"], r["collection"]))
    return out


def test_refresh_takes_the_latest_line_of_each_document(spark, docs, updates):
    database = refresh.refreshed_database(spark, docs, updates)
    new = latest(updates.collect())
    got = {r["doc_id"]: r for r in spark.table(f"`{database}`.issues").collect()}
    typed = {r["doc_id"]: r for r in flatten_issues(docs).collect()}
    assert new and set(got) == set(typed) | set(new)
    for i, row in got.items():
        if i not in new:
            assert row.asDict() == typed[i].asDict()
            continue
        d = json.loads(new[i][1])
        fields = d.get("fields") or {}
        assert row["collection"] == new[i][2] and row["key"] == (d.get("key") or "")
        assert row["status"] == ((fields.get("status") or {}).get("name") or "")
        assert row["assignee"] == ((fields.get("assignee") or {}).get("displayName") or "unassigned")
        assert row["link_count"] == len(fields.get("issuelinks") or [])
    bad = {(r["collection"], r["line"]) for r in spark.table(f"`{database}`.rejected_documents").collect()}
    assert bad and not bad & {(c, line) for _, line, c in new.values()}


def test_refresh_by_runs_again_and_in_any_order(spark, docs, updates):
    once = refresh.refreshed_database(spark, docs, updates)
    names = ["issues", cat.LINKS_TABLE, refresh.REJECTED_TABLE]
    want = [table(spark, once, n) for n in names]
    refresh.run_refresh_job(updates, once)
    assert [table(spark, once, n) for n in names] == want
    stepwise = cat.create_database(spark, new_run_dir(spark, "stepwise"))
    refresh.start_documents(docs, stepwise)
    runs = sorted(r["run"] for r in updates.select("run").distinct().collect())
    for run in [runs[-1], *runs]:  # the last run arrives first, and then again
        refresh.run_refresh_job(updates.where(F.col("run") == run), stepwise)
    assert [table(spark, stepwise, n) for n in names] == want


def test_refresh_can_be_repeated_after_a_stop(spark, docs, updates, monkeypatch):
    want = refresh.refreshed_database(spark, docs, updates)
    database = cat.create_database(spark, new_run_dir(spark, "stopped"))
    refresh.start_documents(docs, database)
    switch, calls = cat.switch_table, []

    def stops(df, name, *rest):
        calls.append(name)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        switch(df, name, *rest)

    monkeypatch.setattr(cat, "switch_table", stops)
    with pytest.raises(RuntimeError):
        refresh.run_refresh_job(updates, database)
    refresh.run_refresh_job(updates, database)
    for name in ("issues", cat.LINKS_TABLE, refresh.REJECTED_TABLE):
        assert table(spark, database, name) == table(spark, want, name)


def test_differences_are_those_of_the_refreshed_rows(spark, docs, updates):
    got = {r["doc_id"]: r for r in refresh.compare_exports(docs, updates).collect()}
    new = latest(updates.collect())
    old = {r["doc_id"]: r for r in refresh.initial_documents(docs, refresh.WHOLE_TEXT).collect()}
    lines = spark.createDataFrame([(i, *v) for i, v in new.items()], "doc_id string, run long, line string, collection string")
    fresh = {r["doc_id"]: r for r in refresh.updated_documents(lines, refresh.WHOLE_TEXT).collect()}
    assert set(got) == set(new)
    for i, row in got.items():
        assert row["in_docs"] == (i in old)
        want = [c for c in ["collection", *EXPORT_COLUMNS] if i in old and old[i][c] != fresh[i][c]]
        if i in old and set(old[i]["links"]) != set(fresh[i]["links"]):
            want.append("links")
        assert row["differences"] == want
    assert any(row["differences"] for row in got.values()) and any(not row["differences"] for row in got.values())


def test_null_and_absent_fields_are_alike(spark):
    # a made-up document in both forms
    schema = ("doc_id string, collection string, key string, link_count long, fields struct<summary:string,description:string,"
              "issuetype:struct<name:string>,status:struct<name:string>,priority:struct<name:string>,"
              "project:struct<key:string,name:string>,assignee:struct<displayName:string>,reporter:struct<displayName:string>,"
              "created:string,updated:string,resolutiondate:string,story_points:double,customfield_10016:double,"
              "issuelinks:array<struct<id:string,type:struct<name:string,outward:string,inward:string>,"
              "outwardIssue:struct<key:string>,inwardIssue:struct<key:string>>>>")
    links = [("1", None, ("B-1",), None), ("2", ("x", "blocks", None), ("B-2",), (None,))]
    docs = spark.createDataFrame([("d1", "c", None, None, ("s", None, None, (None,), None, None, None, None, None, None, None,
                                                           None, 3.0, links))], schema)
    line = ('{"_id":{"$oid":"d1"},"key":null,"fields":{"summary":"s","status":{"name":null},"priority":null,"created":null,'
            '"story_points":null,"customfield_10016":3,"issuelinks":[{"type":{"outward":"blocks"},"outwardIssue":{"key":"B-2"},'
            '"inwardIssue":{"key":null}},{"type":null,"outwardIssue":{"key":"B-1"}},{"type":null,"outwardIssue":{"key":"B-1"}}]}}')
    updates = spark.createDataFrame([("c", 1, line)], "collection string, run long, line string")
    assert [tuple(r) for r in refresh.compare_exports(docs, updates).collect()] == [("d1", True, ["link_count"])]


def test_issue_lookups_equal_a_full_search(spark, sf0001):
    assert_same_rows(load_queries.loaded_issue_lookup(spark, sf0001), duck(sf0001), load_queries.LOADED_ISSUE_LOOKUP_SQL)


def test_each_lookup_column_skips_files(spark):
    database = cat.create_database(spark, new_run_dir(spark, "interleaved"))
    rows = spark.range(20_000).selectExpr(
        "concat('K', 100000 + (id * 7919) % 20000) AS key", "concat('s', crc32(cast(id AS string)) % 8) AS status",
        "concat('t', crc32(cast(-id AS string)) % 8) AS type", "if(id % 50 = 0, null, concat('P', crc32(cast(id * 3 AS string)) % 40)) AS project")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        cat.replace_table(rows, "issues", database, cat.ISSUES_LAYOUT)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    loaded = spark.table(f"`{database}`.issues")
    files = glob.glob(loaded.inputFiles()[0].removeprefix("file:").rpartition("/")[0] + "/*.parquet")
    groups = [m.row_group(g) for f in files for m in [pq.ParquetFile(f).metadata] for g in range(m.num_row_groups)]
    wanted = {"key": "K104711", "status": "s3", "type": "t5", "project": "P17"}
    for column, value in wanted.items():
        ranges = [c.statistics for g in groups for c in [g.column(i) for i in range(g.num_columns)] if c.path_in_schema == column]
        read = sum(s.min <= value <= s.max for s in ranges if s.has_min_max)
        assert 0 < read <= 0.6 * len(groups), (column, read, len(groups))
        assert look_up(loaded, [(column, value)]).count() == rows.where(F.col(column) == value).count() > 0
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, rows.collect()))


def seconds(text):
    for form in ("%Y-%m-%dT%H:%M:%S.%f%z", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            at = datetime.strptime(text or "", form)
        except ValueError:
            continue
        return (at if at.tzinfo else at.replace(tzinfo=timezone.utc)).timestamp()
    return None


def test_blocked_time_equals_a_sweep(spark, sf0001):
    docs, end = issue_docs(spark, sf0001).collect(), seconds("2026-10-01")
    created, resolved, blocks = {}, {}, defaultdict(set)
    for r in read_table(spark, sf0001, "link_history").collect():
        if (at := seconds(r["created"])) is not None:
            created[r["link_id"]] = min(at, created.get(r["link_id"], at))
    for d in docs:
        at = seconds(d["fields"]["resolutiondate"]) if d["fields"] else None
        if d["key"] and at is not None:
            resolved[d["key"]] = min(at, resolved.get(d["key"], at))
    for d in docs:
        for e in (d["fields"]["issuelinks"] if d["fields"] else None) or []:
            kind = e and e["type"]
            for side, name, flip in (("outwardIssue", "blocks", False), ("inwardIssue", "is blocked by", True)):
                if kind and e[side] and kind["outward" if not flip else "inward"] == name and e["id"] in created:
                    a, b = (d["key"], e[side]["key"])[::-1 if flip else 1]
                    start = created[e["id"]]
                    if a and b and min(resolved.get(a, end), end) > start:
                        blocks[b].add((start, min(resolved.get(a, end), end), a))
    want = {}
    for b, found in blocks.items():
        spans = []
        for start, stop, _ in sorted(found):
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], stop)
            else:
                spans.append([start, stop])
        days = [(stop - start) / 86400 for start, stop in spans]
        want[b] = (len({a for *_, a in found}), pytest.approx(sum(days)), pytest.approx(max(days)))
    got = {r["key"]: tuple(r)[1:] for r in change_queries.blocked_time_by_issue(spark, sf0001).collect()}
    assert want and got == want


def test_touching_and_nested_intervals_join(spark):
    rng = random.Random(3)
    month = timelines.SPAN
    rows = [("k", 0, 10), ("k", 10, 20), ("k", 2, 5), ("k", 21, 22), ("m", month - 1, month), ("m", month, month + 5), ("m", 0, 9 * month)]
    rows += [("r", s, s + rng.randrange(1, 3 * month)) for s in rng.sample(range(40 * month), 30)]
    df = spark.createDataFrame(rows, "key string, start long, end long")
    part = F.floor(F.col("start") / month)
    got = sorted(tuple(r) for r in timelines.united(timelines.united(df, "key", part), "key").collect())
    assert got == sorted(tuple(r) for r in timelines.united(df, "key").collect())
    assert [r for r in got if r[0] != "r"] == [("k", 0, 20), ("k", 21, 22), ("m", 0, 9 * month)]


def test_backlog_has_every_month(spark):
    rng, day = random.Random(5), datetime(2020, 1, 1)
    texts = [(day + timedelta(days=rng.randrange(700))).strftime("%Y-%m-%d") for _ in range(60)] + ["", "soon", "2020-02-30"]
    rows = [(rng.choice(["", "A", "B"]), rng.choice(texts), rng.choice(texts)) for _ in range(90)]
    want = {}
    for project in ("", "A", "B"):
        own = [(c[:7], r[:7] if seconds(r) is not None else None) for p, c, r in rows if p == project and seconds(c) is not None]
        months = sorted({m for pair in own for m in pair if m})
        year, month = map(int, months[0].split("-"))
        still_open = 0
        while (name := f"{year}-{month:02d}") <= months[-1]:
            made, done = sum(c == name for c, _ in own), sum(r == name for _, r in own)
            still_open += made - done
            want[project, name] = (made, done, still_open)
            year, month = (year, month + 1) if month < 12 else (year + 1, 1)
    got = timelines.backlog(spark.createDataFrame(rows, "project string, created string, resolved string")).collect()
    assert {(r["project"], r["month"]): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert any(v[:2] == (0, 0) for v in want.values())
