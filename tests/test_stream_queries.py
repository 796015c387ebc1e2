import tempfile

import pytest
from pyspark.sql import functions as F

from issueflow.plans import extract_queries as ex
from issueflow.plans import stream_queries as sq
from issueflow.sources.tables import issue_docs
from issueflow.streaming import documents as sd
from tests.conftest import assert_same_rows, duck, rows_of_spark

CASES = [
    ("stream_qualifying_issues", ex.EXTRACT_ALL_QUALIFYING_SQL),
    ("stream_link_rows", sq.STREAM_LINK_ROWS_SQL),
    ("stream_collection_counts", sq.STREAM_COLLECTION_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_final_result_matches_batch(spark, data_root, name, sql, scale):
    root = f"{data_root}/{scale}"
    assert_same_rows(getattr(sq, name)(spark, root), duck(root), sql)


def _write_part(df, folder):
    df.write.mode("append").parquet(folder)


@pytest.mark.parametrize("builder", ["issues", "links", "documents"])
def test_restart_from_checkpoint_neither_loses_nor_repeats(spark, data_root, builder):
    root = f"{data_root}/odd"
    docs = issue_docs(spark, root)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source = f"{work}/source"
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(3))
    # First arrivals: two thirds of the documents, as several files.
    _write_part(docs.where(bucket != 2).repartition(3), source)
    target = sd.StreamTarget(output=f"{work}/out", checkpoint=f"{work}/checkpoint")
    build = {
        "issues": sd.qualifying_issue_rows,
        "links": sd.distinct_link_rows,
        "documents": sd.distinct_documents,
    }[builder]

    def run():
        stream = sd.document_stream(spark, source, docs.schema, max_files_per_trigger=1)
        sd.run_to_end(build(stream), target, timeout_seconds=300)

    run()
    # Later arrivals: the rest, plus a replay of documents already seen.
    _write_part(docs.where(bucket == 2).repartition(2), source)
    _write_part(docs.where(bucket == 0).limit(50), source)
    run()
    got = spark.read.parquet(target.output)
    batch = build(spark.read.parquet(source))
    assert got.count() == batch.count()
    assert rows_of_spark(got.select(*batch.columns)) == rows_of_spark(batch)
