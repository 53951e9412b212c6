"""Test that intermediate results go to shared storage and task retries affect neither their rows nor their stats."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lakedeps import scratch
from lakedeps.operators.lineage import lineage_edges
from lakedeps.plans.incremental import incremental_lineage
from lakedeps.plans.lineage_build import stage_scripts
from lakedeps.queries.sql import render_sql
from lakedeps.session import session_settings
from lakedeps.sources.keyed_tables import MergeFolder
from lakedeps.sources.objects import scan_scripts
from lakedeps.sources.snapshot import LAYER_FOLDERS, read_table
from tests.comparison import assert_matches_sql, collect_sorted


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it has emitted its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.mark.parametrize("written", [False, True])
def test_retried_task_output_is_materialized_and_counted_once(spark, written):
    result = scratch.materialize_with_stats(
        fail_first_task_attempt(spark.range(0, 100, 1, 2)), "sum(id)", written=written
    )
    assert (result.count, result.metric, result.rows.count()) == (100, 4_950, 100)


def test_merge_with_task_retries_applies_each_change_once(
    spark, odd_snapshot, tmp_path
):
    scripts_df, changes_df = (
        fail_first_task_attempt(read_table(spark, odd_snapshot, name))
        for name in ("scripts", "script_changes")
    )
    merged_df = incremental_lineage(
        scripts_df, changes_df, MergeFolder(spark, str(tmp_path)), batches=1
    )
    assert_matches_sql(merged_df, odd_snapshot, render_sql("incremental_lineage"))


def test_materialized_rows_are_independent_of_source_and_executor_cache(
    spark, script_files
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    edges_df = scratch.materialize(
        lineage_edges(scan_scripts(spark, LAYER_FOLDERS, script_files))
    )
    assert set(checkpoint_dir.rglob("part-*")) - files_before and not edges_df.is_cached

    staged_df = stage_scripts(scan_scripts(spark, LAYER_FOLDERS, script_files))
    Path(script_files, "ddl/Gold/Kpi.sql").write_text("from gold.changed_since")
    assert edges_df.count() == 7 and collect_sorted(
        lineage_edges(staged_df)
    ) == collect_sorted(edges_df)


def test_delete_materialized_removes_files(spark):
    materialized_df = scratch.materialize(spark.range(3), written=True)
    output_dir = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
    scratch.delete_materialized(materialized_df.select("id"))
    assert output_dir.exists()
    scratch.delete_materialized(materialized_df)
    assert not output_dir.exists()


@pytest.mark.parametrize(
    ("limit", "is_small"), [("2k", True), ("1KB", False), ("-1", False)]
)
def test_is_small_respects_broadcast_threshold(spark, limit, is_small):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            scratch.materialize_with_stats(
                spark.range(10).selectExpr("repeat('x', 150) AS text")
            ).is_small
            == is_small
        )


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(spark)
