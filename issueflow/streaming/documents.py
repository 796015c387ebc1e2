"""Continuous versions of the extract: issue documents processed as they arrive.

New document files are picked up from a folder by Spark's file stream source
and processed in micro-batches. Every query keeps its progress and its
de-duplication state in a checkpoint folder and writes to a file sink whose
commit log makes each batch visible exactly once; a query stopped at any
point and started again with the same checkpoint neither loses nor repeats
rows.

The state of each query is one entry per distinct document id (or per
distinct link row). Documents carry no trustworthy event time and late
documents must still count, so no watermark bounds it; on a cluster the
RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) keeps that state on local
disk with checkpointed changelogs instead of in executor memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from issueflow.functions.fields import LINK_COLUMNS, link_count
from issueflow.operators.flatten import flatten_issues, link_rows
from issueflow.operators.selection import MIN_LINKS


@dataclass(frozen=True)
class StreamTarget:
    """Where a streaming query writes its rows and keeps its checkpoint."""

    output: str
    checkpoint: str


def document_stream(spark: SparkSession, path: str, schema: StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed documents read as a stream from ``path`` (a folder or a glob), oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def qualifying_issue_rows(docs: DataFrame, min_links: int = MIN_LINKS) -> DataFrame:
    """Flattened rows of documents with at least ``min_links`` links, each doc_id once."""
    qualifying = docs.where(link_count() >= F.lit(min_links)).dropDuplicates(["doc_id"])
    return flatten_issues(qualifying, keep_ids=True)


def distinct_link_rows(docs: DataFrame, min_links: int = MIN_LINKS) -> DataFrame:
    """Directed link rows of qualifying documents, each distinct row once over the whole stream."""
    qualifying = docs.where(link_count() >= F.lit(min_links))
    return link_rows(qualifying).select(*LINK_COLUMNS).dropDuplicates(LINK_COLUMNS)


def distinct_documents(docs: DataFrame, min_links: int = MIN_LINKS) -> DataFrame:
    """(collection, doc_id, qualifying) of each distinct document of the stream."""
    return docs.dropDuplicates(["doc_id"]).select(
        "collection", "doc_id", (link_count() >= F.lit(min_links)).alias("qualifying"))


def collection_counts(documents: DataFrame) -> DataFrame:
    """Documents and qualifying documents per collection, from ``distinct_documents`` output."""
    return documents.groupBy("collection").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if("qualifying").cast("bigint").alias("qualifying"))


def start_append(rows: DataFrame, target: StreamTarget, available_now: bool = True,
                 name: str | None = None) -> StreamingQuery:
    """Append the stream's rows to a Parquet folder, exactly once per batch.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and picks up new files as they arrive.
    """
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", target.checkpoint)
              .option("path", target.output))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(rows: DataFrame, target: StreamTarget, timeout_seconds: float | None = None) -> None:
    """Process every file present now, then stop; raises if the query failed."""
    query = start_append(rows, target, available_now=True)
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream to {target.output} did not finish in {timeout_seconds}s")
    if query.exception() is not None:
        raise query.exception()
