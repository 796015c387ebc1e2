"""Graph queries checked against plain-Python computations on the same edges."""

from collections import defaultdict

import numpy as np
import pytest

from issueflow.operators import graph as gr
from issueflow.plans import graph_queries as gq
from issueflow.plans import link_queries as lq
from tests.conftest import duck

SCALES = ["sf0.01", "odd"]


def _distinct_edges(root):
    return duck(root).execute(f"{lq._EDGES_SQL} SELECT * FROM dedges").fetchall()


def _blocks(edges):
    out = set()
    for f, t, typ, direction in edges:
        if typ == "blocks" and direction == "outward":
            out.add((f, t))
        if typ == "is blocked by" and direction == "inward":
            out.add((t, f))
    return {(a, b) for a, b in out if a and b}


def _components(vertices, pairs):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    result = {}
    for members in groups.values():
        smallest = min(members)
        for v in members:
            result[v] = (smallest, len(members))
    return result


def _reach(pairs):
    succ = defaultdict(set)
    for a, b in pairs:
        succ[a].add(b)
    reach = {}
    for start in list(succ):
        seen, stack = set(), list(succ[start])
        while stack:
            x = stack.pop()
            if x not in seen:
                seen.add(x)
                stack.extend(succ.get(x, ()))
        reach[start] = seen
    return reach


@pytest.mark.parametrize("scale", SCALES)
def test_link_graph_components(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    edges = _distinct_edges(root)
    vertices = {k for f, t, _, _ in edges for k in (f, t) if k}
    want = _components(vertices, [(f, t) for f, t, _, _ in edges if f and t])
    got = {r["key"]: (r["component"], r["size"]) for r in gq.link_graph_components(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_clusters(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    pairs = [(f, t) for f, t, typ, _ in _distinct_edges(root)
             if typ in ("duplicates", "is duplicated by") and f and t]
    vertices = {k for p in pairs for k in p}
    want = {k: v for k, v in _components(vertices, pairs).items() if v[1] >= 2}
    got = {r["key"]: (r["cluster"], r["size"]) for r in gq.duplicate_clusters(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_transitive_blockers(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    blocks = _blocks(_distinct_edges(root))
    reach = _reach(blocks)
    blocked = {b for _, b in blocks}
    want = {}
    for k in blocked:
        direct = len({a for a, b in blocks if b == k})
        blockers = len({x for x, seen in reach.items() if k in seen and x != k})
        want[k] = (direct, blockers)
    got = {r["key"]: (r["direct"], r["blockers"]) for r in gq.transitive_blockers(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_blocking_cycles(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    reach = _reach(_blocks(_distinct_edges(root)))
    want = {}
    for k, seen in reach.items():
        if k in seen:
            group = [j for j in seen if k in reach.get(j, ())]
            want[k] = (min(group), len(group))
    got = {r["key"]: (r["group_key"], r["size"]) for r in gq.blocking_cycles(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_issue_link_rank_solves_the_rank_equations(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    edges = _distinct_edges(root)
    vertices = sorted({k for f, t, _, _ in edges for k in (f, t) if k})
    index = {k: i for i, k in enumerate(vertices)}
    pairs = set()
    for f, t, _, direction in edges:
        if f and t:
            u, v = (f, t) if direction == "outward" else (t, f)
            if u != v:
                pairs.add((u, v))
    n, d = len(vertices), 0.85
    out = defaultdict(int)
    for u, _ in pairs:
        out[u] += 1
    m = np.zeros((n, n))
    for u, v in pairs:
        m[index[v], index[u]] += 1.0 / out[u]
    for u in vertices:
        if out[u] == 0:
            m[:, index[u]] += 1.0 / n
    want = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    got = {r["key"]: r["rank"] for r in gq.issue_link_rank(spark, root).collect()}
    assert set(got) == set(vertices)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, i in index.items():
        assert abs(got[k] - want[i]) < 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_blocking_depth(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    blocks = _blocks(_distinct_edges(root))
    reach = _reach(blocks)
    keys = {k for pair in blocks for k in pair}
    group = {k: min([k] + [j for j in reach.get(k, ()) if k in reach.get(j, ())]) for k in keys}
    preds = defaultdict(set)
    for a, b in blocks:
        if group[a] != group[b]:
            preds[group[b]].add(group[a])
    memo = {}

    def depth(g):
        stack = [g]
        while stack:
            top = stack[-1]
            todo = [p for p in preds[top] if p not in memo]
            if todo:
                stack.extend(todo)
                continue
            stack.pop()
            memo[top] = max((memo[p] + 1 for p in preds[top]), default=0)
        return memo[g]

    want = {}
    for k in {b for _, b in blocks}:
        cyclic = k in reach.get(k, ())
        want[k] = (group[k], depth(group[k]), cyclic)
    got = {r["key"]: (r["group_key"], r["depth"], r["on_cycle"]) for r in gq.blocking_depth(spark, root).collect()}
    assert got == want


def test_components_move_numbers_instead_of_keys(spark, monkeypatch):
    stored, cut = [], gr._cut
    monkeypatch.setattr(gr, "_cut", lambda df: stored.append(df.dtypes) or cut(df))
    pairs = [(f"K-{i}", f"K-{i + 1}") for i in range(1, 40)] + [("é", "z"), ("z", "z")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    keys = sorted({k for p in pairs for k in p} | {"alone"})
    vertices = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r["key"]: (r["component"], r["size"]) for r in gr.connected_components(vertices, edges).collect()}
    assert got == _components(keys, pairs)
    assert [types for types in stored if "string" in dict(types).values()] == [[("key", "string"), ("id", "bigint")]]


def test_what_a_hub_passes_on_is_not_listed_behind_it(spark, monkeypatch):
    folders, new_dir = {}, gr.new_run_dir
    monkeypatch.setattr(gr, "new_run_dir", lambda s, purpose: folders.setdefault(purpose, new_dir(s, purpose)))
    pairs = [(f"up-{i}", "hub") for i in range(90)] + [("hub", "back"), ("back", "hub"), ("alone", "down-3")] + [
        ("hub", f"down-{i}") for i in range(90)] + [("down-1", "down-2")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    vertices = spark.createDataFrame([(k,) for k in sorted({k for p in pairs for k in p})], "key string")
    got = {r["key"]: r["ancestors"] for r in gr.ancestor_counts(gr.strongly_connected(vertices, edges), edges).collect()}
    reach = _reach(pairs)
    assert got == {k: sum(k in seen and k != x for x, seen in reach.items()) for p in pairs for k in p}
    assert spark.read.parquet(folders["reached-by"]).count() < 10


def test_groups_are_searched_from_their_hubs(spark, monkeypatch):
    stored, cut = [], gr._cut
    monkeypatch.setattr(gr, "_cut", lambda df: stored.append(df.columns) or cut(df))
    path = [(f"K-{i:02}", f"K-{i + 1:02}") for i in range(16)] + [("K-08", "Z-1"), ("K-08", "Z-2")]
    pairs = path + [(b, a) for a, b in path] + [("K-16", "end")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    keys = sorted({k for p in pairs for k in p})
    groups = gr.strongly_connected(spark.createDataFrame([(k,) for k in keys], "key string"), edges)
    assert {r["key"]: (r["group"], r["size"]) for r in groups.collect()} == {
        k: ("end", 1) if k == "end" else ("K-00", 19) for k in keys}
    assert len(stored) < 25


def test_ranks_move_numbers_instead_of_keys(spark, monkeypatch):
    stored, cut = [], gr._cut
    monkeypatch.setattr(gr, "_cut", lambda df: stored.append(df.dtypes) or cut(df))
    edges = spark.createDataFrame([("a", "b")], "src string, dst string")
    vertices = spark.createDataFrame([("a",), ("b",)], "key string")
    got = {r["key"]: r["rank"] for r in gr.page_rank(vertices, edges, tolerance=1e-6).collect()}
    assert got == pytest.approx({"a": 0.5 / 1.425, "b": 0.925 / 1.425}, abs=1e-6)
    assert [types for types in stored if "string" in dict(types).values()] == [[("key", "string"), ("id", "bigint")]]
