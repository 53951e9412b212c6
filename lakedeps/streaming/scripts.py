"""Streaming jobs over script files and script changes."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakedeps.functions.names import file_name, script_table
from lakedeps.operators import lineage, versions
from lakedeps.operators.frames import latest_per_key, union_all
from lakedeps.operators.versions import CHANGE_ORDER
from lakedeps.plans.incremental import EDGES
from lakedeps.reports.quality import layer_violations
from lakedeps.scratch import materialize
from lakedeps.session import clone_session
from lakedeps.sources.folders import Folder
from lakedeps.sources.keyed_tables import UpsertTable, MergeFolder
from lakedeps.sources.objects import decode_script
from lakedeps.streaming import runner

SCRIPT_EDGES = UpsertTable("script_edges", ("path",), CHANGE_ORDER)
ALERT_SCHEMA = (
    "change_id BIGINT, path STRING, changed_at TIMESTAMP_NTZ, ref STRING, rule STRING"
)


def read_script_files(
    spark: SparkSession, folders: Mapping[str, str], root: str = ""
) -> DataFrame:
    """Stream the ``layer``, ``path`` and full ``query`` text of ``.sql`` files arriving in each layer's folder.

    Each file is read once. Files whose names start with ``_`` or ``.`` are incomplete uploads and are skipped.
    """
    # By default Spark runs one listing task per file in a batch, and reads only 32 files per task.
    small_file_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }
    reader = clone_session(spark, small_file_conf).readStream
    # Recursive lookup disables partition inference, under which a subfolder such as v=2 would hide its
    # sibling files. The large maxFileAge stops Spark from ignoring files that arrive with an old timestamp.
    options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": "*.sql",
        "maxFileAge": "36500d",
    }
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    name = file_name("path")
    layer_dfs = []
    for layer, folder in folders.items():
        location = Folder(spark, posixpath.join(root, folder)).qualified()
        files = reader.load(location, "binaryFile", schema, **options)
        scripts = files.filter(
            (F.col("path") == F.concat(F.lit(f"{location}/"), name))
            & ~name.rlike(r"^[_.]")
        )
        path = F.concat(F.lit(posixpath.join(folder, "")), name)
        layer_dfs.append(
            scripts.select(F.lit(layer), path, decode_script("content")).toDF(
                "layer", "path", "query"
            )
        )
    return union_all(*layer_dfs)


def start_file_lineage(
    files: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges each new script's edges into the stored edges; read them with ``file_lineage``."""

    def count_scripts_per_edge(scripts: DataFrame) -> DataFrame:
        return (
            lineage.script_edges(scripts)
            .groupBy(*EDGES.keys)
            .agg(F.count("path").alias("script_count"))
        )

    empty_edges = files.sparkSession.sql(
        "SELECT '' AS source, '' AS target, 0L AS script_count LIMIT 0"
    )
    return runner.start_merge_stream(
        files, EDGES, empty_edges, count_scripts_per_edge, folder, interval
    )


def file_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored edge with ``script_count``, the number of files that produce it."""
    return MergeFolder(spark, folder).read(EDGES)


def start_script_edges(
    scripts: DataFrame, changes: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each script's edges from ``changes``; read them with ``script_edges``.

    A script that is deleted or has no edges keeps a tombstone row, so a late-arriving older put cannot overwrite it.
    """

    def to_edge_rows(scripts_with_refs: DataFrame) -> DataFrame:
        refs = scripts_with_refs.withColumn("full_name", script_table()).withColumn(
            "ref", F.explode_outer("refs")
        )
        return lineage.with_edge_ends(refs).select(
            "path", "source", "target", *CHANGE_ORDER
        )

    def build_updates(batch: DataFrame) -> DataFrame:
        return to_edge_rows(
            latest_per_key(versions.with_edge_refs(batch), ["path"], CHANGE_ORDER)
        )

    initial_edges = to_edge_rows(
        versions.with_edge_refs(versions.as_initial_version(scripts))
    )
    return runner.start_merge_stream(
        changes, SCRIPT_EDGES, initial_edges, build_updates, folder, interval
    )


def script_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges of each non-deleted script, with the ``change_id`` that last updated them."""
    rows = MergeFolder(spark, folder).read(SCRIPT_EDGES)
    return rows.filter("source IS NOT NULL").select(
        "path", "source", "target", "change_id"
    )


def start_layer_alerts(
    scripts: DataFrame,
    changes: DataFrame,
    source_systems: DataFrame,
    folder: str,
    interval: str | None = None,
    num_salts: int | None = None,
) -> StreamingQuery:
    """Alert on each put with a layer violation not present in the deployed script; read with ``layer_alerts``.

    Duplicate changes can arrive arbitrarily late, so deduplication state is kept indefinitely, but only for
    alerts. The join key is salted over ``num_salts`` buckets because streaming queries cannot split skewed joins.
    """
    num_salts = runner.resolve_salt_count(scripts.sparkSession, folder, num_salts)
    baseline_violations = materialize(
        layer_violations(scripts, source_systems).select("path", "ref")
    )
    salted_baseline = baseline_violations.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    violations = layer_violations(changes.filter("op = 'put'"), source_systems)
    salted_violations = violations.withColumn(
        "salt", F.pmod(F.hash("change_id"), num_salts)
    )
    new_violations = salted_violations.join(
        salted_baseline, ["path", "ref", "salt"], "left_anti"
    )
    alerts = new_violations.select(
        "change_id", "path", "changed_at", "ref", "rule"
    ).dropDuplicates(["change_id", "ref"])
    return runner.start_append_stream(alerts, folder, interval)


def layer_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts raised so far."""
    return runner.read_appended_rows(spark, folder, ALERT_SCHEMA)
