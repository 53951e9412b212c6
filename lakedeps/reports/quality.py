"""Quality checks for inconsistencies between scripts, references and the catalog, and the resulting lineage gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions import sql_text
from lakedeps.functions.names import (
    LAYERS,
    first_part,
    has_one_dot,
    script_table,
    unquoted,
)
from lakedeps.graph.edges import degrees
from lakedeps.operators import inventory, lineage
from lakedeps.operators.frames import union_all, with_column_computed_once
from lakedeps.operators.similarity import edit_distance_join
from lakedeps.operators.skew import join_skewed
from lakedeps.scratch import materialize


def rejected_references(scripts: DataFrame) -> DataFrame:
    """Return each script's references that produce no edge, with the ``reason`` and number of ``occurrences``."""
    ref = F.col("ref")
    mentions = scripts.select(
        "path", "layer", F.explode(sql_text.references("query")).alias("ref")
    )
    rejected = (
        mentions.filter(~lineage.gives_edge(ref))
        .groupBy("path", "layer", "ref")
        .count()
    )
    reason = (
        F.when(ref.isin(*sql_text.STOP_WORDS), "stop_word")
        .when(~ref.contains("."), "unqualified")
        .when(F.col("layer") == "bronze", "too_many_dots")
        .otherwise("outside_lake")
    )
    return rejected.select(
        "path",
        "layer",
        "ref",
        reason.alias("reason"),
        F.col("count").alias("occurrences"),
    )


def dangling_references(scripts: DataFrame, listing: DataFrame) -> DataFrame:
    """Return referenced lake tables that are neither defined by a script nor present in the catalog."""
    edges = lineage.lineage_edges(scripts.filter("layer != 'bronze'"))
    referenced = edges.groupBy(F.col("source").alias("ref")).agg(
        F.count("target").alias("readers"), F.min("target").alias("first_reader")
    )
    defined = scripts.select(script_table()).union(
        inventory.permanent_tables(listing).select("full_name")
    )
    return referenced.join(defined.toDF("ref").distinct(), "ref", "left_anti")


def suggest_reference_fixes(scripts: DataFrame, listing: DataFrame) -> DataFrame:
    """Suggest the closest script table within edit distance 2 of each dangling reference, with a candidate count."""
    dangling = materialize(dangling_references(scripts, listing).select("ref"))
    best_matches = (
        edit_distance_join(dangling, materialize(lineage.script_tables(scripts)))
        .groupBy(F.col("query").alias("ref"))
        .agg(
            F.min(F.struct("distance", "name")).alias("best"),
            F.count("name").alias("candidates"),
        )
    )
    return dangling.join(best_matches, "ref", "left").selectExpr(
        "ref",
        "best.name AS suggestion",
        "best.distance",
        "coalesce(candidates, 0) AS candidates",
    )


def resolved_lineage(scripts: DataFrame, listing: DataFrame) -> DataFrame:
    """Build silver and gold edges after unquoting references, splitting on commas and dropping catalog prefixes.

    Only sources present in the catalog are kept. Edges missing from the standard lineage are flagged as ``recovered``.
    """
    mentions = scripts.filter("layer IN ('silver', 'gold')").select(
        script_table().alias("target"),
        F.explode(F.array_distinct(sql_text.references("query"))).alias("ref"),
    )
    split_refs = mentions.withColumn(
        "piece", F.explode(F.split(unquoted("ref"), ","))
    ).filter("contains(piece, '.')")
    is_valid_as_written = (
        F.col("source") == F.col("ref")
    ) & sql_text.is_lake_reference(F.col("ref"))
    edges = (
        split_refs.withColumn("source", F.substring_index("piece", ".", -2))
        .groupBy("source", "target")
        .agg((~F.bool_or(is_valid_as_written)).alias("recovered"))
    )
    deployed = (
        inventory.permanent_tables(listing).selectExpr("full_name AS source").distinct()
    )
    return join_skewed(edges, deployed, "source", "left_semi")


def script_catalog_gaps(scripts: DataFrame, listing: DataFrame) -> DataFrame:
    """Return tables that have a script but are not deployed, and deployed lake tables that have no script."""
    deployed = inventory.permanent_tables(listing).filter(
        F.lower("db_name").isin(*LAYERS)
    )
    table_records = union_all(
        scripts.select(script_table().alias("full_name"), "path"),
        deployed.selectExpr("full_name", "true AS deployed"),
        lineage.reader_counts(
            lineage.lineage_edges(scripts.filter("layer != 'bronze'"))
        ),
    )
    tables = table_records.groupBy("full_name").agg(
        F.min("path").alias("path"),
        F.max("deployed").alias("deployed"),
        F.sum("readers").alias("readers"),
    )
    return tables.filter("(path IS NULL) != (deployed IS NULL)").selectExpr(
        "full_name",
        "IF(path IS NULL, 'no_script', 'not_deployed') AS gap",
        "path",
        "coalesce(readers, 0) AS readers",
    )


def script_name_collisions(scripts: DataFrame) -> DataFrame:
    """Return scripts that map to the same table, with the number of ``files`` and distinct SQL ``variants``."""
    definitions = materialize(
        scripts.select(
            "path",
            script_table().alias("full_name"),
            sql_text.token_fingerprint("query").alias("variant"),
        )
    )
    tables = definitions.groupBy("full_name").agg(
        F.count("path").alias("files"), F.count_distinct("variant").alias("variants")
    )
    return join_skewed(definitions, tables.filter("files > 1"), "full_name").select(
        "path", "full_name", "files", "variants"
    )


def bronze_name_mismatches(scripts: DataFrame) -> DataFrame:
    """Return bronze scripts whose edge targets all differ from their own table, which breaks lineage to silver."""
    edges = materialize(
        lineage.script_edges(scripts).select(
            "path", "layer", "full_name", "source", "target"
        )
    )
    targets = (
        edges.filter("layer = 'bronze'")
        .groupBy("path", "full_name")
        .agg(F.collect_set("target").alias("targets"))
    )
    node_degrees = degrees(lineage.distinct_edges(edges)).withColumnRenamed(
        "node", "full_name"
    )
    mismatched = targets.filter("NOT array_contains(targets, full_name)")
    return join_skewed(mismatched, node_degrees, "full_name", "left").selectExpr(
        "path",
        "full_name",
        "array_join(sort_array(targets), ' ') AS edge_targets",
        "coalesce(entering, 0) > 0 AS fed_elsewhere",
        "coalesce(leaving, 0) AS readers",
    )


def written_name_mismatches(scripts: DataFrame) -> DataFrame:
    """Return scripts that write no table, or a different table from the one their file path implies."""
    with_written_name = with_column_computed_once(
        scripts, "written_name", sql_text.written_name("query")
    )
    table_names = with_written_name.select(
        "path", script_table().alias("full_name"), "written_name"
    )
    return table_names.filter("written_name IS DISTINCT FROM full_name")


def layer_violations(scripts: DataFrame, source_systems: DataFrame) -> DataFrame:
    """Return one row per reference that violates the layer order, replacing ``query`` with ``ref`` and ``rule``.

    ``scripts`` may be a streaming DataFrame.
    """
    refs = F.filter(F.array_distinct(sql_text.references("query")), has_one_dot)
    prefix = unquoted(first_part("ref"))
    mentions = (
        scripts.withColumn("ref", F.explode(refs))
        .withColumn("prefix", prefix)
        .drop("query")
    )
    registry = source_systems.selectExpr(
        "source_name AS prefix", "true AS is_source_system"
    )
    rule = F.expr("""CASE
        WHEN (layer = 'bronze' AND prefix IN ('silver', 'gold')) OR (layer = 'silver' AND prefix = 'gold')
            THEN 'reads_later_layer'
        WHEN layer = 'gold' AND prefix = 'bronze' THEN 'skips_silver'
        WHEN layer IN ('silver', 'gold') AND is_source_system THEN 'reads_source'
    END""")
    classified_refs = join_skewed(mentions, registry, "prefix", "left").withColumn(
        "rule", rule
    )
    return classified_refs.filter("rule IS NOT NULL").drop("prefix", "is_source_system")
