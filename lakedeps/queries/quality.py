"""Quality checks that validate scripts and references against each other, the catalog and the layering rules."""

from pyspark.sql import DataFrame, SparkSession

from lakedeps.reports import parsed, quality
from lakedeps.sources.catalog import save_table, scratch_database
from lakedeps.sources.snapshot import read_scripts, read_table


def rejected_references(
    spark: SparkSession, snapshot: str, database: str | None = None
) -> DataFrame:
    """Save the scanned references that produced no edge, so that none are silently dropped.

    Returns one row per script and reference, with the ``reason``: a stop word, a missing database, too many dots,
    or not a lake table.
    """
    rejected = quality.rejected_references(read_scripts(spark, snapshot))
    return save_table(
        rejected, database or scratch_database(spark), "rejected_references"
    )


def dangling_references(spark: SparkSession, snapshot: str) -> DataFrame:
    """List referenced lake tables that have neither a script nor a catalog entry.

    These are mostly typos and retired tables. Each row includes the reader count and an example reader to
    investigate.
    """
    return quality.dangling_references(
        read_scripts(spark, snapshot), read_table(spark, snapshot, "table_schemas")
    )


def suggest_reference_fixes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Suggest a spelling correction for each name in ``dangling_references``.

    The suggestion is the closest script table within an edit distance of two. Rows with multiple ``candidates``
    need manual review.
    """
    return quality.suggest_reference_fixes(
        read_scripts(spark, snapshot), read_table(spark, snapshot, "table_schemas")
    )


def resolved_lineage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rebuild the silver and gold edges from normalized names validated against the catalog.

    The keyword scan treats quotes, commas and a catalog prefix as part of a name. Edges found only after
    normalization are marked ``recovered``.
    """
    return quality.resolved_lineage(
        read_scripts(spark, snapshot), read_table(spark, snapshot, "table_schemas")
    )


def script_catalog_gaps(spark: SparkSession, snapshot: str) -> DataFrame:
    """List lake tables that exist in either the scripts or the deployed catalog, but not both.

    The reader count helps prioritize each gap.
    """
    return quality.script_catalog_gaps(
        read_scripts(spark, snapshot), read_table(spark, snapshot, "table_schemas")
    )


def script_name_collisions(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the scripts that map to the same table as another script.

    File names that differ only in case collide. A single ``variant`` means harmless duplicates; with multiple
    variants, the last script to run determines the result.
    """
    return quality.script_name_collisions(read_scripts(spark, snapshot))


def bronze_name_mismatches(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the bronze scripts whose name matches none of the tables they load.

    The lineage names a bronze table after its source, while silver scripts reference it by file name. A mismatch
    disconnects the source system from its downstream tables.
    """
    return quality.bronze_name_mismatches(read_scripts(spark, snapshot))


def written_name_mismatches(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the scripts whose CREATE, INSERT or MERGE target does not match their file name.

    Lineage targets are derived from file names, so these scripts' edges point to the wrong table.
    """
    return quality.written_name_mismatches(read_scripts(spark, snapshot))


def layer_violations(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the reads that violate the layering rules, with one row per script and reference.

    A script may not read a later layer, gold may not read bronze, and only bronze may read a registered source
    system.
    """
    violations = quality.layer_violations(
        read_scripts(spark, snapshot), read_table(spark, snapshot, "source_systems")
    )
    return violations.select("path", "layer", "ref", "rule")


def parsed_table_lineage(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse each script's SQL for its input and target tables to validate the keyword scan.

    Returns one row per script, role and table. ``verdict`` indicates whether the scan matched, missed the table
    or reported a false positive.
    """
    return parsed.parsed_table_lineage(read_scripts(spark, snapshot))
