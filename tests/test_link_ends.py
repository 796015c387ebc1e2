"""Links joined with their issues over bucketed tables."""

import re

from issueflow.operators import link_ends
from issueflow.session import new_run_dir
from issueflow.sources import catalog


def test_hot_key_is_split_and_no_table_is_shuffled(spark):
    issues = spark.createDataFrame(
        [("HUB-1", "HUB", "Epic", "Open"), ("HUB-1", "HUB", "Epic", "Done"), ("HUB-1", "HUB", "Epic", "Done"),
         (None, "HUB", "Bug", "Open"), *[(f"A-{i}", "A", "Bug", None) for i in range(300)]],
        "key string, project string, type string, status string")
    pairs = [(f"A-{i}", "HUB-1") for i in range(400)] + [("HUB-1", f"A-{i}") for i in range(90)] + [
        (None, "A-1"), ("A-2", None), (None, None), ("A-1", "A-1"), ("A-1", "A-1")]
    links = spark.createDataFrame([(a, b, t, "outward") for a, b in pairs for t in ("blocks", "Blocks")],
                                  "from_key string, to_key string, link_type string, direction string")
    database = catalog.create_database(spark, new_run_dir(spark, "ends-test"))
    tables = link_ends.store_by_key(issues, links, database, part_links=50)
    hot = tables.links.where("to_key = 'HUB-1'").groupBy("to_part").count().collect()
    assert len(hot) == 16 and max(r["count"] for r in hot) < 120

    found = link_ends.links_of_type(tables, "blocks")
    states = {"HUB-1": [("HUB", "Epic", "Open"), ("HUB", "Epic", "Done")],
              **{f"A-{i}": [("A", "Bug", None)] for i in range(300)}}
    missing = [(None, None, None)]
    want = [(a, b, "outward", a in states, *f, b in states, *t) for a, b in set(pairs)
            for f in states.get(a, missing) for t in states.get(b, missing)]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    plan = found._jdf.queryExecution().sparkPlan().toString()
    executed = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Join") == 2 and len(re.findall(r"Exchange hashpartitioning", executed.split("Initial Plan")[-1])) == 1


def test_empty_tables_give_no_links(spark):
    issues = spark.createDataFrame([], "key string, project string, type string, status string")
    links = spark.createDataFrame([], "from_key string, to_key string, link_type string, direction string")
    database = catalog.create_database(spark, new_run_dir(spark, "ends-test"))
    assert link_ends.links_of_type(link_ends.store_by_key(issues, links, database), "blocks").count() == 0
