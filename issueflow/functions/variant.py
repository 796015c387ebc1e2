"""Column expressions that read schemaless JSON documents held as VARIANT.

A JSON document tells three states apart that a struct cannot: a key that
is absent, a key whose value is null, and a key holding an empty object.
``try_variant_get(doc, path, 'variant')`` keeps them apart: it returns SQL
NULL for an absent path and a variant null for a JSON null, which
``is_variant_null`` detects. Reading a child of a null, non-object or empty
parent finds nothing, so it counts as absent.

All of this is built from Spark's variant functions, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from issueflow.functions.fields import (
    DEFAULT_ASSIGNEE,
    DEFAULT_LINK_TYPE,
    DEFAULT_REPORTER,
    DEFAULT_TEXT,
    DESCRIPTION_CHARS,
)

# JSON paths of the export columns inside a raw document.
KEY_PATH = "$.key"
ID_PATH = "$._id['$oid']"
LINKS_PATH = "$.fields.issuelinks"

# Variant scalar types that are JSON numbers.
_NUMBER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def node(doc: Column, path: str, nulls: bool = True) -> Column:
    """The value at ``path`` as a variant; SQL NULL when the path is absent.

    Without ``nulls`` a JSON null counts as absent too.
    """
    value = F.try_variant_get(doc, path, "variant")
    return value if nulls else F.when(~is_json_null(value), value)


def present(doc: Column, path: str) -> Column:
    """Whether ``path`` exists in the document (a JSON null counts as present)."""
    return node(doc, path).isNotNull()


def is_json_null(value: Column) -> Column:
    """Whether a variant value is a JSON null."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def as_text(value: Column) -> Column:
    """A string as itself; another JSON value as its compact JSON text; null as NULL.

    Variant objects keep their keys sorted, so the JSON text has keys in code
    point order at every level and no spaces.
    """
    return F.try_variant_get(value, "$", "string")


def text_or_default(doc: Column, path: str, default: str = DEFAULT_TEXT, nulls: bool = True) -> Column:
    """The text at ``path``; ``default`` if absent; NULL if a JSON null."""
    value = node(doc, path, nulls)
    return F.when(value.isNull(), F.lit(default)).otherwise(as_text(value))


def doc_id(doc: Column) -> Column:
    """Text of ``_id.$oid``, NULL when absent."""
    return as_text(node(doc, ID_PATH))


def key_text(doc: Column) -> Column:
    """Text of ``key``, NULL when absent or null (the identity of the document)."""
    return as_text(node(doc, KEY_PATH))


def links_array(doc: Column) -> Column:
    """The link array as ``array<variant>``; NULL if absent, null or not an array."""
    return F.try_variant_get(doc, LINKS_PATH, "array<variant>")


def links_kind(doc: Column) -> Column:
    """'array', 'null' or 'other' for a present link field; NULL when absent."""
    value = node(doc, LINKS_PATH)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(is_json_null(value), F.lit("null"))
            .when(links_array(doc).isNotNull(), F.lit("array"))
            .otherwise(F.lit("other")))


def link_count(doc: Column) -> Column:
    """Number of link elements; 0 if the field is absent or null; NULL if not an array."""
    kind = links_kind(doc)
    return (F.when(kind == "array", F.array_size(links_array(doc)))
            .when(kind.isNull() | (kind == "null"), F.lit(0))
            .cast("bigint"))


def timestamp_text(doc: Column, path: str, nulls: bool = True) -> Column:
    """A time value as text, without parsing strings.

    Absent gives '', a JSON null the text 'None', a string itself. An object
    ``{"$date": T}`` with ISO-8601 UTC text T gives 'YYYY-MM-DD HH:MM:SS', plus
    '.ffffff' only when the fraction is not zero.
    """
    value = node(doc, path, nulls)
    date_text = F.try_variant_get(value, "$['$date']", "string")
    pattern = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.(\d+))?"
    day = F.regexp_extract(date_text, pattern, 1)
    clock = F.regexp_extract(date_text, pattern, 2)
    fraction = F.substring(F.rpad(F.regexp_extract(date_text, pattern, 3), 6, "0"), 1, 6)
    rendered = F.concat(
        day, F.lit(" "), clock,
        F.when(fraction == "000000", F.lit("")).otherwise(F.concat(F.lit("."), fraction)))
    return (F.when(value.isNull(), F.lit(DEFAULT_TEXT))
            .when(is_json_null(value), F.lit("None"))
            .when(date_text.isNotNull() & (day != ""), rendered)
            .otherwise(as_text(value)))


def is_number(value: Column) -> Column:
    """Whether a variant value is a JSON number."""
    kind = F.schema_of_variant(value)
    return F.coalesce(kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL"), F.lit(False))


def story_points(doc: Column, primary: str = "$.fields.story_points",
                 fallback: str = "$.fields.customfield_10016", nulls: bool = True) -> Column:
    """Story points from the first present of two fields, as DOUBLE.

    The first field is used whenever its key exists, even holding null. Null,
    0, false and any value that is not a JSON number give 0.0.
    """
    first = node(doc, primary, nulls)
    chosen = F.when(first.isNotNull(), first).otherwise(node(doc, fallback))
    number = F.try_variant_get(chosen, "$", "double")
    return F.when(is_number(chosen), F.coalesce(number, F.lit(0.0))).otherwise(F.lit(0.0)) + F.lit(0.0)


def description_text(doc: Column, chars: int = DESCRIPTION_CHARS,
                     path: str = "$.fields.description") -> Column:
    """The first ``chars`` code points of the description; '' if absent or null."""
    value = node(doc, path)
    text = F.when(value.isNull() | is_json_null(value), F.lit(DEFAULT_TEXT)).otherwise(as_text(value))
    return F.substring(F.coalesce(text, F.lit(DEFAULT_TEXT)), 1, chars)


def export_columns(doc: Column, description_chars: int = DESCRIPTION_CHARS, nulls: bool = True) -> list[Column]:
    """The 15 issue export columns of a raw JSON document, in export order.

    Without ``nulls`` a field that holds null is filled like an absent one.
    """
    text = {
        "key": (KEY_PATH, DEFAULT_TEXT),
        "summary": ("$.fields.summary", DEFAULT_TEXT),
        "type": ("$.fields.issuetype.name", DEFAULT_TEXT),
        "status": ("$.fields.status.name", DEFAULT_TEXT),
        "priority": ("$.fields.priority.name", DEFAULT_TEXT),
        "project": ("$.fields.project.key", DEFAULT_TEXT),
        "project_name": ("$.fields.project.name", DEFAULT_TEXT),
        "assignee": ("$.fields.assignee.displayName", DEFAULT_ASSIGNEE),
        "reporter": ("$.fields.reporter.displayName", DEFAULT_REPORTER),
    }
    return [
        *[text_or_default(doc, path, default, nulls).alias(name) for name, (path, default) in text.items()],
        timestamp_text(doc, "$.fields.created", nulls).alias("created"),
        timestamp_text(doc, "$.fields.updated", nulls).alias("updated"),
        timestamp_text(doc, "$.fields.resolutiondate", nulls).alias("resolved"),
        story_points(doc, nulls=nulls).alias("story_points"),
        F.coalesce(link_count(doc), F.lit(0).cast("bigint")).alias("link_count"),
        description_text(doc, description_chars).alias("description"),
    ]


def link_edges(doc: Column, nulls: bool = True) -> Column:
    """Array of the directed link rows of a raw document, for use with ``inline``.

    A null element gives nothing. A side that is present and not null gives a
    row; its target key is '' if absent and NULL if null; its link type is
    ``type.outward`` / ``type.inward`` when ``type`` is an object holding that
    key (a null stays NULL), else 'relates to'. Without ``nulls`` null fields
    count as absent.
    """
    from_key = text_or_default(doc, KEY_PATH, nulls=nulls)

    def side(el: Column, issue: str, type_field: str, direction: str) -> Column:
        target = node(el, f"$.{issue}")
        row = F.struct(
            from_key.alias("from_key"),
            text_or_default(target, "$.key", nulls=nulls).alias("to_key"),
            text_or_default(el, f"$.type.{type_field}", DEFAULT_LINK_TYPE, nulls).alias("link_type"),
            F.lit(direction).alias("direction"),
        )
        return F.when(target.isNotNull() & ~is_json_null(target), row)

    per_element = F.transform(
        links_array(doc),
        lambda el: F.array(
            side(el, "outwardIssue", "outward", "outward"),
            side(el, "inwardIssue", "inward", "inward"),
        ),
    )
    return F.array_compact(F.flatten(per_element))
