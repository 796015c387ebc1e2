"""Web captures in WARC archives, and one index over all of them.

Equal payloads are stored once, in the record of the highest id; the others
revisit it. Each archive yields a run of index entries in the order of URL key
and time. Ranges of the key order are dealt to tasks, and each task merges its
parts of all runs with a loser tree, so the index is in order as a whole.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issueflow.llm.texts import stored

#: Payloads shorter than this (in bytes) are stored every time.
LEAST_SHARED = 1000
#: Captures and about how many bytes of them go into one archive file, so that a task can hold the file.
FILE_CAPTURES = 10_000
FILE_BYTES = 64 << 20
#: A file of the longest payloads only has this many times as many bytes at most.
UNEVEN = 8
#: Index entries that a task merges at a time, roughly.
RANGE_ENTRIES = 250_000
BREAK = "\r\n"


def _holders(captures: DataFrame, capture_id: str, least: int) -> DataFrame:
    """(_digest, _holder): the highest id of each payload that several captures share."""
    return captures.where(F.col("_bytes") >= least).groupBy("_digest").agg(
        F.max(capture_id).alias("_holder"), F.min(capture_id).alias("_least")).where(
        "_least < _holder").select("_digest", "_holder")


def _captures_per_file(sizes: DataFrame) -> int:
    """How many captures fit an archive file, from the mean and the largest of column ``_bytes``."""
    mean, largest = sizes.agg(F.avg("_bytes"), F.max("_bytes")).first()
    return max(1, min(FILE_CAPTURES, int(FILE_BYTES / max(mean or 0, (largest or 0) / UNEVEN, 1))))


def write_archives(captures: DataFrame, path: str, capture_id: str = "capture_id", url: str = "url",
                   captured_at: str = "captured_at", payload: str = "payload",
                   least_shared: int = LEAST_SHARED) -> None:
    """Write every capture as a record of gzipped WARC files in the folder ``path``.

    A null payload counts as empty, a null URL too, a null time as the start of
    1970. Ids have to be unique; a capture without one is not written. Files
    hold fewer captures where payloads are long; a payload longer than a file's
    usual size is stored whole. Further columns are ignored.
    """
    source = captures.where(F.col(capture_id).isNotNull()).select(
        F.col(capture_id).alias("_id"), F.coalesce(F.col(payload), F.lit("")).alias("_payload"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"\s", "%20").alias("_url"),
        F.coalesce(F.col(captured_at), F.timestamp_seconds(F.lit(0))).alias("_time")).withColumn(
        "_digest", F.sha1(F.col("_payload").cast("binary"))).withColumn("_bytes", F.octet_length("_payload"))
    full = source.join(_holders(source, "_id", least_shared), "_digest", "left")
    revisit = F.coalesce(F.col("_holder") != F.col("_id"), F.lit(False)) & (F.col("_bytes") >= least_shared)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.col("_bytes").cast("string"), F.lit(BREAK * 2))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("_bytes"))
    head = F.concat_ws(
        BREAK, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:capture:"), F.col("_id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format("_time", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("_url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:capture:"), F.col("_holder").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block.cast("string")), F.lit(BREAK))
    record = F.concat(head, http, F.when(revisit, F.lit("")).otherwise(F.col("_payload")))
    # two line breaks end a record, so Spark's text files are WARC files
    full.select(record.alias("value")).write.option("lineSep", BREAK * 2).option("compression", "gzip").option(
        "maxRecordsPerFile", _captures_per_file(source)).text(path)


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a gzipped WARC file, read one after the other."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data)))
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the last to the first, then path and query."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path.rstrip('/') or '/'}{query}".lower()


def loser_tree_merge(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs. Each inner node keeps the loser of its match, so one path is replayed a step."""
    k = max(len(runs), 1)
    rest = [iter(run) for run in runs]
    head = [next(r, None) for r in rest] or [None]
    losers = [-1] * k

    def before(a: int, b: int) -> bool:
        return head[b] is None or (head[a] is not None and (head[a], a) < (head[b], b))

    def play(node: int) -> int:
        if node >= k:
            return node - k
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if before(a, b) else (b, a)
        return winner

    winner = play(1) if k > 1 else 0
    while head[winner] is not None:
        yield head[winner]
        head[winner] = next(rest[winner], None)
        node = (winner + k) // 2
        while node:
            if before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


ENTRY = ("url_key string, captured_at string, capture_id string, record_type string, refers_to string, "
         "payload_bytes long, payload_digest string, archive string")


def _entries(spark: SparkSession, path: str) -> DataFrame:
    """One sorted run of index entries for each archive; bodies are checked against their digest."""
    import hashlib

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"], strict=True):
                run = []
                for h, block in records(data):
                    http, _, body = block.partition(b"\r\n\r\n")
                    digest = h["warc-payload-digest"].removeprefix("sha1:")
                    if h["warc-type"] == "response" and hashlib.sha1(body).hexdigest() != digest:
                        raise ValueError(f"{name}: {h['warc-record-id']} does not match its digest")
                    run.append((url_key(h["warc-target-uri"]), h["warc-date"], h["warc-record-id"][13:-1],
                                h["warc-type"], h.get("warc-refers-to", "")[13:-1] or None,
                                int(http.rpartition(b": ")[2]), digest, name.rpartition("/")[2]))
                run.sort()
                yield pd.DataFrame(run, columns=[f.split()[0] for f in ENTRY.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInPandas(read, ENTRY)


def merged_index(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all archives in ``path``, ordered by URL key, time and id over all partitions.

    Columns: url_key, captured_at, capture_id, record_type, refers_to (the id
    of the capture that holds a revisit's payload), payload_bytes and
    payload_digest of the full payload, archive.
    """
    names = [f.split()[0] for f in ENTRY.split(", ")]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                runs.setdefault(row[-1], []).append(row)
        for run in runs.values():
            run.sort(key=lambda row: row[:3])  # in order already, unless parts of it came in another one
        keyed = [[(row[:3], row) for row in run] for run in runs.values()]
        yield pd.DataFrame([row for _, row in loser_tree_merge(keyed)], columns=names)

    entries = stored(_entries(spark, path), "capture-runs")
    ranges = max(entries.count() // RANGE_ENTRIES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return entries.repartitionByRange(ranges, "url_key", "captured_at", "capture_id").mapInPandas(merge, ENTRY)
