"""Column expressions that read typed (struct) issue documents.

On a struct column an absent key and a null leaf are the same thing: both
read as SQL NULL. So every default here applies to NULL, which also covers a
NULL parent struct, because reading a child of a NULL struct gives NULL.

Every function returns a plain ``Column`` built from Spark's built-in
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults used by the issue export when a value is missing.
DEFAULT_TEXT = ""
DEFAULT_ASSIGNEE = "unassigned"
DEFAULT_REPORTER = "unknown"
DEFAULT_LINK_TYPE = "relates to"
DESCRIPTION_CHARS = 300

# Export column -> path inside the typed document, for the plain text columns.
TEXT_PATHS = {
    "summary": "fields.summary",
    "type": "fields.issuetype.name",
    "status": "fields.status.name",
    "priority": "fields.priority.name",
    "project": "fields.project.key",
    "project_name": "fields.project.name",
    "created": "fields.created",
    "updated": "fields.updated",
    "resolved": "fields.resolutiondate",
}

LINKS_PATH = "fields.issuelinks"


def field_or_default(path: str, default: str = DEFAULT_TEXT) -> Column:
    """The value at ``path``, or ``default`` where it (or a parent) is NULL."""
    return F.coalesce(F.col(path), F.lit(default))


def key_or_empty(col: str = "key") -> Column:
    """The issue key with NULL read as empty text."""
    return F.coalesce(F.col(col), F.lit(DEFAULT_TEXT))


def link_count(path: str = LINKS_PATH) -> Column:
    """Number of elements of the link array, 0 when the array or a parent is NULL.

    Repeated and NULL elements are counted: this is the array length. It is
    taken from the array of one small leaf (the link ids), which has the same
    length, so a Parquet scan reads that single nested column instead of every
    field of every link.
    """
    return F.coalesce(F.array_size(F.col(f"{path}.id")), F.lit(0)).cast("bigint")


def story_points(primary: str = "fields.story_points",
                 fallback: str = "fields.customfield_10016") -> Column:
    """Story points from the first non-NULL of two fields; NULL or zero gives 0.0."""
    value = F.coalesce(F.col(primary), F.col(fallback)).cast("double")
    return F.when(value.isNull() | (value == 0), F.lit(0.0)).otherwise(value)


def truncate_text(col: Column, chars: int = DESCRIPTION_CHARS) -> Column:
    """The first ``chars`` code points of ``col``; NULL gives empty text."""
    return F.substring(F.coalesce(col, F.lit(DEFAULT_TEXT)), 1, chars)


def export_columns(description_chars: int = DESCRIPTION_CHARS) -> list[Column]:
    """The 15 issue export columns, in export order, for a typed document row."""
    text = {name: field_or_default(path).alias(name) for name, path in TEXT_PATHS.items()}
    return [
        key_or_empty().alias("key"),
        text["summary"],
        text["type"],
        text["status"],
        text["priority"],
        text["project"],
        text["project_name"],
        field_or_default("fields.assignee.displayName", DEFAULT_ASSIGNEE).alias("assignee"),
        field_or_default("fields.reporter.displayName", DEFAULT_REPORTER).alias("reporter"),
        text["created"],
        text["updated"],
        text["resolved"],
        story_points().alias("story_points"),
        link_count().alias("link_count"),
        truncate_text(F.col("fields.description"), description_chars).alias("description"),
    ]


EXPORT_COLUMNS = [
    "key", "summary", "type", "status", "priority", "project", "project_name",
    "assignee", "reporter", "created", "updated", "resolved", "story_points",
    "link_count", "description",
]

EXPORT_SCHEMA = (
    "key STRING, summary STRING, type STRING, status STRING, priority STRING, "
    "project STRING, project_name STRING, assignee STRING, reporter STRING, "
    "created STRING, updated STRING, resolved STRING, story_points DOUBLE, "
    "link_count BIGINT, description STRING"
)

LINK_COLUMNS = ["from_key", "to_key", "link_type", "direction"]


def link_edges(links: Column, from_key: Column) -> Column:
    """Array of the directed link rows that the elements of ``links`` yield.

    Each non-NULL element gives an outward row if ``outwardIssue`` is set and,
    independently, an inward row if ``inwardIssue`` is set, so 0, 1 or 2 rows.
    The owning issue is always ``from_key``; ends are never swapped.
    Use with ``inline`` to get one row per edge in a single pass over the array.
    """

    def side(el: Column, issue: str, type_field: str, direction: str) -> Column:
        row = F.struct(
            from_key.alias("from_key"),
            F.coalesce(el[issue]["key"], F.lit(DEFAULT_TEXT)).alias("to_key"),
            F.coalesce(el["type"][type_field], F.lit(DEFAULT_LINK_TYPE)).alias("link_type"),
            F.lit(direction).alias("direction"),
        )
        return F.when(el[issue].isNotNull(), row)

    per_element = F.transform(
        links,
        lambda el: F.array(
            side(el, "outwardIssue", "outward", "outward"),
            side(el, "inwardIssue", "inward", "inward"),
        ),
    )
    return F.array_compact(F.flatten(per_element))
