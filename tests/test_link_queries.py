import pytest
from pyspark.sql import functions as F

from issueflow.operators import links as lk
from issueflow.operators import similarity
from issueflow.operators.links import links_created_by_month
from issueflow.plans import link_queries as lq
from tests.conftest import assert_same_rows, duck

CASES = [
    ("issue_links_lookup", lq.ISSUE_LINKS_LOOKUP_SQL),
    ("project_link_summary", lq.PROJECT_LINK_SUMMARY_SQL),
    ("link_target_indegree", lq.LINK_TARGET_INDEGREE_SQL),
    ("dangling_link_targets", lq.DANGLING_LINK_TARGETS_SQL),
    ("reciprocal_links", lq.RECIPROCAL_LINKS_SQL),
    ("status_type_matrix", lq.STATUS_TYPE_MATRIX_SQL),
    ("resolution_days_by_project", lq.RESOLUTION_DAYS_BY_PROJECT_SQL),
    ("cross_collection_keys", lq.CROSS_COLLECTION_KEYS_SQL),
    ("two_hop_links", lq.TWO_HOP_LINKS_SQL),
    ("link_type_direction_balance", lq.LINK_TYPE_DIRECTION_BALANCE_SQL),
    ("open_blockers", lq.OPEN_BLOCKERS_SQL),
    ("field_presence_profile", lq.FIELD_PRESENCE_PROFILE_SQL),
    ("stale_stored_link_counts", lq.STALE_STORED_LINK_COUNTS_SQL),
    ("repeated_documents", lq.REPEATED_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, scale):
    root = f"{data_root}/{scale}"
    assert_same_rows(getattr(lq, name)(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_targets_within_five_percent(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    exact = {r[0]: (r[1], r[2]) for r in duck(root).execute(lq.EXACT_DISTINCT_TARGETS_SQL).fetchall()}
    got = {r["collection"]: r for r in lq.approx_distinct_targets(spark, root).collect()}
    assert set(got) == set(exact)
    for collection, (rows, targets) in exact.items():
        assert got[collection]["link_rows"] == rows
        estimate = got[collection]["distinct_targets"]
        if targets == 0:
            assert estimate == 0
        else:
            assert abs(estimate - targets) <= 0.05 * targets


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_are_ranked_link_counts(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    counts = {}
    for collection, n in duck(root).execute(lq.DOCUMENT_LINK_COUNTS_SQL).fetchall():
        counts.setdefault(collection, []).append(n)
    got = {r["collection"]: r for r in lq.approx_link_count_quantiles(spark, root).collect()}
    assert set(got) == set(counts)
    for collection, values in counts.items():
        row = got[collection]
        assert row["documents"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * len(values)
            assert at_most >= (q - 0.01) * len(values)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_targets(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    exact = dict(duck(root).execute(lq.TARGET_COUNTS_SQL).fetchall())
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    cut = ranked[min(19, len(ranked) - 1)]
    got = {r["to_key"]: r["estimate"] for r in lq.approx_top_targets(spark, root).collect()}
    assert len(got) == min(20, len(exact))
    for key, estimate in got.items():
        assert abs(estimate - exact[key]) <= 0.001 * total
        assert exact[key] >= cut - 0.002 * total
    for key, n in exact.items():
        if n > cut + 0.002 * total:
            assert key in got


def _word_set(text):
    return frozenset(text.lower().split())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_summary_pairs_against_all_pairs(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    docs = [(d, k, _word_set(s)) for d, k, s in duck(root).execute(lq.SUMMARIES_SQL).fetchall()]
    docs = [x for x in docs if len(x[2]) >= 3]
    # Brute force over all pairs, indexed by word to skip pairs with nothing in common.
    by_word = {}
    for i, (_, _, words) in enumerate(docs):
        for w in words:
            by_word.setdefault(w, []).append(i)
    exact = {}
    for i, (d, _, words) in enumerate(docs):
        others = {j for w in words for j in by_word[w] if j > i}
        for j in others:
            e = docs[j]
            sim = len(words & e[2]) / len(words | e[2])
            exact[tuple(sorted((d, e[0])))] = sim
    got = {(r["doc_a"], r["doc_b"]): r["similarity"] for r in lq.similar_summary_pairs(spark, root).collect()}
    for pair, sim in got.items():
        assert pair[0] < pair[1]
        assert sim >= 0.7
        assert abs(sim - exact[pair]) < 1e-12
    strong = [p for p, s in exact.items() if s >= 0.8]
    found = sum(1 for p in strong if p in got)
    assert found >= 0.95 * len(strong)


def test_links_created_by_month(spark, data_root):
    # made-up link elements and creation times
    docs = spark.sql("""SELECT struct(array(
        named_struct('id', '1', 'type', named_struct('name', 'Blocks')),
        named_struct('id', '1', 'type', named_struct('name', 'Blocks')),
        named_struct('id', '2', 'type', named_struct('name', 'Blocks')),
        named_struct('id', '3', 'type', named_struct('name', CAST(NULL AS STRING))),
        named_struct('id', CAST(NULL AS STRING), 'type', named_struct('name', 'Blocks'))) AS issuelinks) AS fields""")
    history = spark.createDataFrame(
        [("1", "2020-03-01T00:30:00.000+0100"), ("1", "2020-03-02"), ("2", "2020-02-30"), ("2", None),
         ("3", "2019-12-31 23:59:59"), ("9", "2019-01-01")], "link_id string, created string")
    got = {tuple(r) for r in links_created_by_month(docs, history).collect()}
    assert got == {("2020-02", "Blocks", 1), (None, "Blocks", 1), ("2019-12", None, 1)}
    assert lq.link_churn_by_month(spark, f"{data_root}/odd").count() > 0


def test_chains_of_a_hub_are_made_in_parts(spark):
    n = 2 * lk.HUB_PART
    pairs = [(f"in-{i}", "hub") for i in range(n)] + [("hub", "in-0"), ("hub", "b"), ("hub", "b"), ("b", "c"), ("hub", "hub")]
    chains = lk.two_hops(spark.createDataFrame(pairs, "src string, dst string"))
    plan = chains._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join")]  # chains, which far outnumber pairs, are not grouped
    blocked = {}
    for a, b in set(pairs):
        blocked.setdefault(a, set()).add(b)
    want = sorted((a, b, c) for a, ends in blocked.items() for b in ends for c in blocked.get(b, ()) if a != c)
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        rows = chains.select("*", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(tuple(r)[:3] for r in rows) == want
    assert len({r[3] for r in rows if r["via_key"] == "hub"}) > 1


def test_only_sets_with_similar_sketches_are_given_their_words(spark):
    shared = ["rare", "rarer"]
    sets = {"a": [*shared, *(f"c{i}" for i in range(8))], "b": [*shared, *(f"d{i}" for i in range(8))]}
    sets["c"] = [*sets["a"][:9], "other"]
    # makes the words after the first two common ones
    sets |= {f"more{n}": [f"{side}{i}" for i in range(8)] + [f"own{n}-{i}" for i in range(8)]
             for n, side in enumerate("ccccdddd")}
    frame = spark.createDataFrame(list(sets.items()), "set string, words array<string>")
    lists = {r["set"]: set(r["entries"]) for r in similarity.entries(frame).groupBy("set").agg(
        F.collect_set("entry").alias("entries")).collect()}
    assert lists["a"] & lists["b"] and lists["a"] & lists["c"]
    met = {(r["a"], r["b"]) for r in similarity.candidates(frame).collect()}
    assert ("a", "c") in met
    assert ("a", "b") not in met
