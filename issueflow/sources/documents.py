"""Document sources: raw JSON lines, typed documents and the collection listing.

Raw lines are parsed with ``try_parse_json`` into a VARIANT column, so a
document keeps absent, null and empty fields apart and needs no schema.
Lines that are not JSON objects are set aside with a reason instead of
failing the job or turning silently into NULL documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issueflow.functions import variant as V

# A JSON object starts with '{' after optional JSON whitespace.
_OBJECT_START = r"^[ \t\r\n]*\{"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Distinct (collection, line) rows with ``doc`` parsed (NULL unless a JSON object).

    Repeated lines are one document; the partial aggregation of the
    de-duplication removes repeats inside each task before the shuffle.
    Objects that repeat a key are accepted, for which the session's setting
    for variants is switched on and stays so; the last value counts.
    """
    return with_document(lines.select("collection", "line").dropDuplicates(["collection", "line"]))


def with_document(lines: DataFrame) -> DataFrame:
    """``lines`` with ``doc``, the parsed ``line`` (see ``parse_lines``).

    ``doc`` comes out of an explode, or Spark would parse a line again for each later use.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = F.try_parse_json("line")
    # the parser ignores what follows a value; as the only element of an array
    # and as a member of an object, a line with anything after it does not parse
    alone = F.size(F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]"))),
                                     "$", "array<variant>")) == 1
    member = F.try_parse_json(F.concat(F.lit('{"d":'), "line", F.lit("}"))).isNotNull()
    is_object = F.col("line").rlike(_OBJECT_START) & parsed.isNotNull() & alone & member
    return lines.select("*", F.explode(F.array(F.when(is_object, parsed))).alias("doc"))


def with_reason(parsed: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a usable document, else why it is set aside.

    'unparsable' when the line is not a JSON object; 'links_not_array' when
    ``fields.issuelinks`` is present and neither an array nor null.
    """
    doc = F.col("doc")
    reason = (F.when(doc.isNull(), F.lit("unparsable"))
              .when(V.links_kind(doc) == "other", F.lit("links_not_array")))
    return parsed.withColumn("reason", reason)


def scan_json_documents(lines: DataFrame) -> DataFrame:
    """Every distinct line that is a JSON object: collection, doc_id, key, doc."""
    parsed = parse_lines(lines).where(F.col("doc").isNotNull())
    return parsed.select(
        "collection",
        V.doc_id(F.col("doc")).alias("doc_id"),
        V.key_text(F.col("doc")).alias("key"),
        "doc",
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Distinct lines that are not usable documents, with the reason."""
    return (with_reason(parse_lines(lines))
            .where(F.col("reason").isNotNull())
            .select("collection", "line", "reason"))


def usable_documents(lines: DataFrame) -> DataFrame:
    """Documents whose link field, if present, is an array or null; with their line."""
    return (with_reason(parse_lines(lines))
            .where(F.col("reason").isNull())
            .select("collection", "line",
                    V.doc_id(F.col("doc")).alias("doc_id"),
                    V.key_text(F.col("doc")).alias("key"),
                    "doc"))


def discover_collections(catalog: DataFrame, *document_sources: DataFrame) -> DataFrame:
    """Every collection listed in the catalog or holding documents in any source.

    Each source contributes only its distinct collection names (a partial
    aggregation per task), so the full outer join runs on a handful of rows.
    """
    names = None
    for source in document_sources:
        part = source.select("collection").distinct()
        names = part if names is None else names.unionByName(part)
    holding = names.distinct().withColumn("has_documents", F.lit(True))
    listed = catalog.select("collection", "kind").withColumn("listed", F.lit(True))
    joined = listed.join(holding, on="collection", how="full_outer")
    return joined.select(
        "collection",
        "kind",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("has_documents", F.lit(False)).alias("has_documents"),
    )
