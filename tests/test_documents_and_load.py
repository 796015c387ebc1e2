"""Examples and edge cases of flattening, typing, CSV exchange and the run."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from issueflow.functions.fields import EXPORT_COLUMNS
from issueflow.operators import conform as cf
from issueflow.operators.flatten import flatten_issues
from issueflow.plans import load as ld
from issueflow.plans.extract import run_extract_job
from issueflow.plans.extract_json import flatten_json
from issueflow.sources import catalog as cat
from issueflow.sources.csv import export_csv, scan_csv
from issueflow.sources.documents import usable_documents
from issueflow.sources.tables import issue_docs

# Made-up issue documents for the tests.
FULL = {
    "_id": {"$oid": "5f00000000000000000000aa"},
    "key": "ORBIT-77",
    "link_count": 9,
    "fields": {
        "summary": "Antenna stalls, \"again\"\nafter dusk",
        "issuetype": {"name": "Incident"}, "status": {}, "priority": None,
        "project": {"key": "ORBIT", "name": "Ground station"},
        "assignee": None, "reporter": {"displayName": "M. Okafor"},
        "created": "2019-07-20T20:17:40.000+0000",
        "customfield_10016": 8,
        "description": "é" * 301,
        "issuelinks": [{"id": "1", "type": {"name": "Relates"}, "inwardIssue": {"key": "ORBIT-3"}},
                       {"id": "2", "type": None, "outwardIssue": {"key": None}}],
    },
}
BARE = {"_id": {"$oid": "5f00000000000000000000ab"}, "key": "ORBIT-78"}
NULL_PARENTS = BARE | {"key": "ORBIT-79", "fields": dict.fromkeys(
    ["issuetype", "status", "project", "assignee", "reporter", "issuelinks", "story_points"])}


def _json_rows(spark, *docs):
    lines = spark.createDataFrame([("c1", json.dumps(d)) for d in docs], "collection STRING, line STRING")
    return {r["key"]: r for r in flatten_json(usable_documents(lines)).collect()}


def test_document_with_gaps_from_json(spark):
    row = _json_rows(spark, FULL)["ORBIT-77"]
    assert (row["type"], row["status"], row["priority"]) == ("Incident", "", "")
    assert row["summary"] == FULL["fields"]["summary"]
    assert (row["project"], row["project_name"]) == ("ORBIT", "Ground station")
    assert (row["assignee"], row["reporter"]) == ("unassigned", "M. Okafor")
    assert row["created"] == "2019-07-20T20:17:40.000+0000"
    assert (row["story_points"], row["link_count"]) == (8.0, 2)
    assert row["description"] == "é" * 300


@pytest.mark.parametrize("document", [BARE, NULL_PARENTS], ids=["no fields", "null parents"])
def test_missing_objects_leave_the_defaults(spark, data_root, document):
    raw = _json_rows(spark, document)[document["key"]]
    schema = issue_docs(spark, f"{data_root}/odd").schema
    lines = spark.createDataFrame([(json.dumps(document | {"doc_id": "d1", "collection": "c1"}),)], "line STRING")
    [typed] = flatten_issues(lines.select(F.from_json("line", schema).alias("d")).select("d.*")).collect()
    names = {"assignee": "unassigned", "reporter": "unknown", "key": document["key"], "story_points": 0.0, "link_count": 0}
    for row in (raw, typed):
        assert {c: row[c] for c in EXPORT_COLUMNS} == dict.fromkeys(EXPORT_COLUMNS, "") | names


def test_values_that_are_no_text(spark):
    lines = [{"_id": {"$oid": str(i)}, "key": str(i), "fields": {"description": text, "created": time}} for i, (text, time) in enumerate([
        ({"b": [1, None], "a": {"d": True, "c": "x y"}}, {"$date": "2021-02-03T04:05:06.120Z"}),
        ([2.5, "é"], {"$date": "2021-02-03T04:05:06Z"}),
        (12, None),
        ("\U0001f600" * 301, "3 Feb, 4 pm"),
    ])]
    rows = _json_rows(spark, *lines)
    assert [rows[str(i)]["description"] for i in range(4)] == [
        '{"a":{"c":"x y","d":true},"b":[1,null]}', '[2.5,"é"]', "12", "\U0001f600" * 300]
    assert [rows[str(i)]["created"] for i in range(4)] == [
        "2021-02-03 04:05:06.120000", "2021-02-03 04:05:06", "None", "3 Feb, 4 pm"]


# Values of each kind; a column has the narrowest type that all of its values allow.
WHOLE = ["0", "00041", "-17", "+8", "9223372036854775807", "-9223372036854775808"]
DECIMAL = ["9223372036854775808", "0.25", "-.75", "6.", "4E-3", "+12e2"]
OTHER = ["five", "TRUE", "2031-12-24", "7 ", "1_000", "9f", "0x1F", "Infinity", "-", "1,5"]


def _type_of(spark, values):
    return cf.infer_column_types(spark.createDataFrame([(v,) for v in values], "c STRING"))[0].data_type


def test_one_value_widens_a_column(spark):
    assert _type_of(spark, WHOLE) == "bigint"
    assert _type_of(spark, [*WHOLE, None]) == _type_of(spark, [None]) == "double precision"
    columns = {f"c{i}": [*WHOLE, v] for i, v in enumerate(DECIMAL)} | {f"t{i}": [*DECIMAL, v] for i, v in enumerate(OTHER)}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} STRING" for c in columns))
    assert {t.name: t.data_type for t in cf.infer_column_types(df)} == {
        c: "text" if c[0] == "t" else "double precision" for c in columns}


def test_no_rows_types_every_column_text(spark):
    df = spark.createDataFrame([], "a STRING, b STRING")
    assert [t.data_type for t in cf.infer_column_types(df)] == ["text", "text"]


def test_conversion_and_copy_null_text(spark):
    df = spark.createDataFrame([("007", "\\N", "NA"), ("12", "x", "y")], "n STRING, t STRING, u STRING")
    out, types = cf.conform(df, excluded=())
    assert [t.data_type for t in types] == ["bigint", "text", "text"]
    rows = sorted(out.collect())
    assert rows[0]["n"] == 7 and rows[0]["t"] is None and rows[0]["u"] is None
    assert rows[1]["t"] == "x"


def test_excluded_columns_match_case_sensitively(spark):
    df = spark.createDataFrame([("k", "a", "P")], "key STRING, assignee STRING, Priority STRING")
    assert cf.drop_excluded_columns(df).columns == ["key", "Priority"]


def test_null_tokens_are_whole_and_case_sensitive(spark):
    values = ["", "NA", " NA", "na", "None", "null", "#N/A", "ok"]
    df = spark.createDataFrame([(v,) for v in values], "c STRING")
    got = [r["c"] for r in cf.null_tokens(df).collect()]
    assert got == [None, None, " NA", "na", None, None, None, "ok"]


# Made-up awkward text for the CSV round trip.
AWKWARD = ["a,b", 'say "hi"', "line1\nline2", "cr\r\nlf", " padded ", "\ttab", "back\\slash",
           "emoji \U0001f600", "é", "zero​width", "", "\\N"]


def test_csv_round_trip_is_byte_identical(spark):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(AWKWARD)], "id STRING, text STRING")
    out = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    export_csv(df.repartition(3), f"{out}/x")
    back = {r["id"]: r["text"] for r in scan_csv(spark, f"{out}/x").collect()}
    assert back == {str(i): v for i, v in enumerate(AWKWARD)}
    # A rerun replaces what was written.
    export_csv(df.limit(2), f"{out}/x")
    assert scan_csv(spark, f"{out}/x").count() == 2


def test_extract_reports_and_exports(spark, data_root):
    docs = issue_docs(spark, f"{data_root}/odd")
    out = tempfile.mkdtemp(prefix="extract-", dir="/tmp")
    qualifying, collections, edges = {}, set(), set()
    for d in docs.select("doc_id", "collection", "key", "fields.issuelinks").collect():
        collections.add(d["collection"])
        if len(d["issuelinks"] or []) < 3:
            continue
        qualifying[d["doc_id"]] = d["collection"]
        edges |= {(d["key"] or "", link[side]["key"] or "", side) for link in d["issuelinks"] if link
                  for side in ("outwardIssue", "inwardIssue") if link[side]}
    for k in (5, None):
        reports = run_extract_job(docs, f"{out}/issues", f"{out}/links", k=k, keep_ids=True)
        counts = {r["collection"]: r["issues"] for r in reports["collection_counts"].collect()}
        of_all = {c: list(qualifying.values()).count(c) for c in collections}
        assert counts == {c: min(n, k or n) for c, n in of_all.items()}
    assert {r["doc_id"] for r in scan_csv(spark, f"{out}/issues").collect()} == set(qualifying)
    written = {(r["from_key"], r["to_key"], r["direction"] + "Issue") for r in scan_csv(spark, f"{out}/links").collect()}
    assert written == edges


def _etl_paths():
    out = tempfile.mkdtemp(prefix="etl-", dir="/tmp")
    return f"{out}/issues", f"{out}/links", f"{out}/tables"


def test_etl_skip_flags(spark, data_root):
    docs = issue_docs(spark, f"{data_root}/odd")
    issues, links, tables = _etl_paths()
    db = cat.create_database(spark, tables)
    assert ld.etl_run(docs, issues, links, db, skip_export=True, skip_load=True) is None
    assert not os.path.exists(issues)
    assert ld.etl_run(docs, issues, links, db, skip_load=True) is None
    assert os.path.exists(issues) and not spark.catalog.tableExists(f"{db}.issues")
    loaded = ld.etl_run(docs, issues, links, db, skip_export=True).count()
    assert loaded == scan_csv(spark, issues).count()
    assert spark.catalog.tableExists(f"{db}.ticket_links")
    # A rerun replaces both exports and both tables.
    assert ld.etl_run(docs, issues, links, db).count() == loaded


def test_failed_extract_prevents_load(spark):
    issues, links, tables = _etl_paths()
    db = cat.create_database(spark, tables)
    broken = spark.createDataFrame([("d1", "c1")], "doc_id STRING, collection STRING")
    with pytest.raises(Exception):
        ld.etl_run(broken, issues, links, db)
    assert not spark.catalog.tableExists(f"{db}.issues")
