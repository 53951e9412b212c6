"""Derive layer tables and lineage edges from scripts.

A bronze script produces an edge ``a -> bronze.b`` for each two-part reference ``a.b``: the target is
named after the source table, not the file. A silver or gold script produces an edge from each of
its lake references to its own table. Self-loops, cycles and unresolved references are all kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedeps.functions import sql_text
from lakedeps.functions.names import first_part, has_one_dot, script_table
from lakedeps.operators import extract
from lakedeps.operators.frames import lower_strings, union_all


def bronze_tables(scripts: DataFrame) -> DataFrame:
    """Return one row per bronze script and reference, keeping duplicates, stop words and quotes."""
    return _layer_table(extract.extract_refs(scripts), "bronze")


def silver_tables(scripts: DataFrame) -> DataFrame:
    """Return one row per silver script and distinct lake reference."""
    return _layer_table(extract.extract_lake_refs(scripts), "silver")


def gold_tables(scripts: DataFrame) -> DataFrame:
    """Return one row per gold script and distinct lake reference."""
    return _layer_table(extract.extract_lake_refs(scripts), "gold")


def _layer_table(scripts_with_refs: DataFrame, layer: str) -> DataFrame:
    prefix = layer.capitalize()
    return (
        scripts_with_refs.filter(F.col("layer") == layer)
        .transform(extract.name_scripts)
        .transform(extract.qualify_names)
        .select("path", "name", "query", "refs")
        .transform(lower_strings)
        .transform(extract.explode_refs)
        .toDF(f"{prefix}Path", f"{prefix}TableName", f"{prefix}Query", "tables_from")
    )


def bronze_sources(bronze: DataFrame) -> DataFrame:
    """Return ``source`` and ``bronze_table`` for each two-part reference in the output of ``bronze_tables``."""
    ref = F.col("tables_from")
    source, target = _bronze_edge(_without_double_quotes(ref))
    return bronze.filter(has_one_dot(ref)).select(
        source.alias("source"), target.alias("bronze_table")
    )


def to_edges(df: DataFrame, source: str, target: str) -> DataFrame:
    """Select two columns as ``Source`` and ``Target``, dropping rows with a null source."""
    return df.filter(F.col(source).isNotNull()).select(
        F.col(source).alias("Source"), F.col(target).alias("Target")
    )


def union_edges(sources: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Union the edges from ``bronze_sources``, ``silver_tables`` and ``gold_tables``, keeping duplicates."""
    return union_all(
        to_edges(sources, "source", "bronze_table"),
        to_edges(silver, "tables_from", "SilverTableName"),
        to_edges(gold, "tables_from", "GoldTableName"),
    )


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct source and target pairs, dropping all other columns."""
    return edges.select("source", "target").distinct()


def lineage_from_layer_tables(
    sources: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Build the same output as ``table_lineage`` from saved layer tables instead of scripts."""
    return distinct_edges(union_edges(sources, silver, gold)).toDF("Source", "Target")


def table_lineage(scripts: DataFrame) -> DataFrame:
    """Return the distinct edges with the published column names ``Source`` and ``Target``."""
    return lineage_edges(scripts).toDF("Source", "Target")


def lineage_edges(scripts: DataFrame) -> DataFrame:
    """Return the distinct ``source`` and ``target`` pairs, using one scan of the queries and one shuffle of names."""
    return distinct_edges(script_edges(scripts))


def script_edges(scripts: DataFrame) -> DataFrame:
    """Return one row per script and distinct edge, adding ``source``, ``target`` and its table's ``full_name``."""
    return explode_edges(scripts.withColumn("full_name", script_table()), edge_refs())


def explode_edges(df: DataFrame, refs: Column | str) -> DataFrame:
    """Explode an ``edge_refs`` array into ``source`` and ``target`` rows. Requires ``layer`` and ``full_name``."""
    return with_edge_ends(df.withColumn("ref", F.explode(refs))).drop("ref")


def edge_deltas(changes: DataFrame) -> DataFrame:
    """Diff a script's ``before`` and ``after`` ``edge_refs`` into added (``delta`` 1) and removed (-1) edges."""
    old = "coalesce(before, array())"
    new = "coalesce(after, array())"
    deltas_sql = f"stack(2, 1, array_except({new}, {old}), -1, array_except({old}, {new})) AS (delta, refs)"
    return explode_edges(changes.selectExpr("*", deltas_sql), "refs").drop(
        "before", "after", "refs"
    )


def script_tables(scripts: DataFrame) -> DataFrame:
    """Return the distinct tables that scripts define, as ``full_name``, without reading the query text."""
    return scripts.select(script_table().alias("full_name")).distinct()


def table_owners(scripts: DataFrame) -> DataFrame:
    """Return each script table as ``full_name``, with the minimum ``owner_team`` among its scripts."""
    return scripts.groupBy(script_table().alias("full_name")).agg(
        F.min("owner_team").alias("owner_team")
    )


def table_inputs(edges: DataFrame) -> DataFrame:
    """Return each table as ``full_name`` with each direct upstream ``input``, excluding self-loops."""
    return edges.filter("source != target").selectExpr(
        "target AS full_name", "source AS input"
    )


def reader_counts(edges: DataFrame) -> DataFrame:
    """Count the ``readers`` of each source (``full_name``), excluding self-loops. Expects deduplicated edges."""
    return (
        edges.filter("source != target")
        .groupBy("source")
        .count()
        .toDF("full_name", "readers")
    )


def gives_edge(ref: Column) -> Column:
    """Return whether a reference produces a lineage edge, given the row's ``layer``."""
    is_silver_or_gold_edge = F.expr(
        "layer IN ('silver', 'gold')"
    ) & sql_text.is_lake_reference(ref)
    return F.when(_is_bronze(), has_one_dot(ref)).otherwise(is_silver_or_gold_edge)


def edge_ref(ref: Column) -> Column:
    """Normalize a reference so that all references producing the same edge compare equal."""
    return F.when(_is_bronze(), _without_double_quotes(ref)).otherwise(ref)


def edge_refs() -> Column:
    """Return an array with one ``edge_ref`` per distinct edge derived from the row's ``layer`` and ``query``."""
    return F.array_distinct(
        F.transform(F.filter(sql_text.references("query"), gives_edge), edge_ref)
    )


def with_edge_ends(df: DataFrame) -> DataFrame:
    """Add ``source`` and ``target``. Requires ``layer``, ``full_name`` and a ``ref`` normalized by ``edge_ref``."""
    source, target = _bronze_edge(F.col("ref"))
    return df.withColumns(
        {
            "source": F.when(_is_bronze(), source).otherwise(F.col("ref")),
            "target": F.when(_is_bronze(), target).otherwise(F.col("full_name")),
        }
    )


def _is_bronze() -> Column:
    return F.expr("layer = 'bronze'")


def _without_double_quotes(ref: Column) -> Column:
    return F.replace(ref, F.lit('"'))


def _bronze_edge(ref: Column) -> tuple[Column, Column]:
    return first_part(ref), F.concat(F.lit("bronze."), F.substring_index(ref, ".", -1))
