"""A document store exported as folders: one folder of JSON-lines files for each collection.

A folder is named like its collection, with characters that paths treat
specially written as percent codes (``a/b`` is ``a%2Fb``). A name may have the
prefix ``collection=``, which Spark puts before it when it writes a frame
partitioned by that column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX = "collection="


def _decoded(name: Column) -> Column:
    """Percent codes as characters; a plus sign stays one."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def collection_of(folder: Column) -> Column:
    """The collection that a folder with this name holds."""
    return _decoded(F.regexp_replace(folder, f"^{PREFIX}", ""))


def list_collections(spark: SparkSession, path: str) -> DataFrame:
    """(collection) of every folder at ``path``, also of empty ones.

    The driver lists names only, one for each collection. Names that start with
    a dot or an underscore are hidden, as everywhere in Spark.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    names = [(s.getPath().getName(),) for s in found if s.isDirectory() and s.getPath().getName()[0] not in "._"]
    return spark.createDataFrame(names, "folder string").select(collection_of(F.col("folder")).alias("collection"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(collection, line): every line of the files in the folders at ``path``.

    Only CR and LF end a line. Files may be compressed and lie in folders further down.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getRawPath()
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    # the path of a file is a URI, in which the codes of a name are coded again
    file = F.regexp_replace(F.col("_metadata.file_path"), "^[^:/]+:(//[^/]*)?", "")
    inside = F.substring(file, F.lit(len(root.rstrip("/")) + 2), F.char_length(file))
    return lines.select(collection_of(_decoded(F.substring_index(inside, "/", 1))).alias("collection"),
                        F.col("value").alias("line"))


def documents_per_collection(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """(collection, documents): how many of ``documents`` each folder's collection has, 0 for empty folders."""
    counts = documents.groupBy("collection").agg(F.count(F.lit(1)).alias("documents"))
    return list_collections(spark, path).join(counts, "collection", "left").select(
        "collection", F.coalesce("documents", F.lit(0)).alias("documents"))
