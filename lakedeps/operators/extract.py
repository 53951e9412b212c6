"""Transformations for a DataFrame of scripts with the columns ``layer``, ``path`` and ``query``.

They can be chained with ``DataFrame.transform``. Only ``audit_scripts`` triggers a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions import sql_text
from lakedeps.functions.names import script_name


def name_scripts(scripts: DataFrame) -> DataFrame:
    """Add ``name``: the file name without ``.sql``. Any CREATE statement in the query is ignored."""
    return scripts.withColumn("name", script_name())


def qualify_names(scripts: DataFrame, column: str = "name") -> DataFrame:
    """Prefix ``column`` with the layer and a dot, even if it is already qualified."""
    return scripts.withColumn(column, F.concat("layer", F.lit("."), column))


def clean_scripts(scripts: DataFrame) -> DataFrame:
    """Add ``clean_text``: the lowercased query on a single line, with comments removed."""
    return scripts.withColumn("clean_text", sql_text.clean_text("query"))


def tokenize_scripts(scripts: DataFrame) -> DataFrame:
    """Add ``tokens``: an array of the query's tokens."""
    return scripts.withColumn("tokens", sql_text.tokens("query"))


def extract_refs(scripts: DataFrame) -> DataFrame:
    """Add ``refs``: every name after FROM or JOIN, in order of appearance and including duplicates."""
    return scripts.withColumn("refs", sql_text.references("query"))


def extract_source_refs(
    scripts: DataFrame, stop_words: Sequence[str] = sql_text.STOP_WORDS
) -> DataFrame:
    """Add ``refs`` as ``extract_refs`` does, excluding ``stop_words``."""
    return scripts.withColumn(
        "refs", sql_text.source_references(sql_text.references("query"), stop_words)
    )


def extract_lake_refs(scripts: DataFrame) -> DataFrame:
    """Add ``refs``: the distinct references to lake tables, sorted in byte order."""
    return scripts.withColumn(
        "refs", sql_text.lake_references(sql_text.references("query"))
    )


def explode_refs(scripts: DataFrame) -> DataFrame:
    """Explode ``refs`` into one row per ``ref``. A script without references keeps one row with a null ``ref``."""
    return scripts.withColumn("ref", F.explode_outer("refs")).drop("refs")


def numbered_refs(scripts: DataFrame) -> DataFrame:
    """Replace ``query`` with one row per reference, adding ``ref`` and its 1-based ``position``."""
    exploded = scripts.select(
        "*", F.posexplode(sql_text.references("query")).alias("position", "ref")
    )
    return exploded.withColumn("position", F.col("position") + 1).drop("query")


def audit_scripts(scripts: DataFrame) -> DataFrame:
    """Count the paths, names and queries per layer, and flag in ``agree`` whether the three counts match."""
    per_name = (
        name_scripts(scripts)
        .groupBy("layer", "name")
        .agg(
            F.count("path").alias("paths"),
            F.count("name").alias("names"),
            F.count("query").alias("texts"),
        )
    )
    counts = per_name.groupBy("layer").agg(
        *(F.sum(name).alias(name) for name in ("paths", "names", "texts")),
        F.count("name").alias("distinct_names")
    )
    return counts.withColumn("agree", F.expr("paths = names AND names = texts"))
