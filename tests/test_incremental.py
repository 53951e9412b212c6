"""Test that incremental merge results are independent of batching, arrival order and interruptions."""

import random
from pathlib import Path

import pytest

from lakedeps.plans import incremental
from lakedeps.queries.changes import lineage_history
from lakedeps.queries.sql import expand_ctes
from lakedeps.reports.changes import lineage_as_of
from lakedeps.session import session_settings
from lakedeps.sources import keyed_tables
from lakedeps.sources.keyed_tables import CounterTable, MergeFolder
from tests.comparison import assert_matches_sql, collect_sorted
from tests.odd_lake import TABLES, timestamp_at, change_row, make_df

JOBS = [
    (incremental.merge_script_changes, "scripts", "script_changes"),
    (incremental.incremental_lineage, "scripts", "script_changes"),
    (incremental.merge_column_inventory, "table_schemas", "schema_changes"),
]
TOTALS = CounterTable("totals", ("key",), ("total",))


def totals(spark, **counts: int) -> dict:
    return {TOTALS: make_df(spark, "key STRING, total BIGINT", counts.items())}


def test_unreadable_schema_changes_are_quarantined_once(spark, tmp_path):
    schemas_df, changes_df = (
        make_df(spark, name, TABLES[name])
        for name in ("table_schemas", "schema_changes")
    )
    merge_folder = MergeFolder(spark, str(tmp_path))
    for _ in range(2):
        incremental.merge_column_inventory(
            schemas_df, changes_df, merge_folder, batches=1
        )
    assert collect_sorted(
        merge_folder.read(incremental.UNREADABLE_CHANGES).select("change_id")
    ) == [(3,), (10,)]


@pytest.mark.parametrize(
    "job", [incremental.merge_script_changes, incremental.incremental_lineage]
)
def test_merge_write_size_depends_on_batch_not_table_size(spark, tmp_path, job):
    upserts = [
        change_row(i, "put", f"gold.t{i}", "from silver.x", 1, 1) for i in range(100)
    ]
    changes_df = make_df(spark, "script_changes", upserts)
    bytes_written = []
    for size in (10_000, 100_000):
        scripts_df = spark.range(size).selectExpr(
            "'ddl/Gold/t' || id || '.sql' AS path",
            "'gold' AS layer",
            "'from silver.s' || id AS query",
            "'' owner_team",
        )
        assert (
            job(
                scripts_df,
                changes_df,
                MergeFolder(spark, str(tmp_path / str(size))),
                batches=1,
            ).count()
            == size
        )
        bytes_written.append(
            sum(
                file.stat().st_size for file in tmp_path.glob(f"{size}/*/2-*/*.parquet")
            )
        )
    assert 0 < bytes_written[1] < 1.5 * bytes_written[0] and bytes_written[1] < 50_000


def test_merge_sums_counts_and_deletes_zero_totals(spark, tmp_path):
    merge_folder = MergeFolder(spark, str(tmp_path))
    merge_folder.merge(totals(spark, a=1, b=2, c=3, d=4))
    merge_folder.merge(totals(spark, a=5))
    merge_folder.merge(totals(spark, b=-2, e=1))
    merge_folder.merge(totals(spark))
    assert collect_sorted(merge_folder.read(TOTALS)) == [
        ("a", 6),
        ("c", 3),
        ("d", 4),
        ("e", 1),
    ]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = MergeFolder(spark, str(tmp_path))
    second_writer = MergeFolder(spark, str(tmp_path))
    first_writer.merge(totals(spark, a=1))
    with pytest.raises(FileExistsError):
        second_writer.merge(totals(spark, a=2))
    assert collect_sorted(MergeFolder(spark, str(tmp_path)).read(TOTALS)) == [("a", 1)]


def test_compaction_skips_large_part_and_deletes_only_current_run_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "_PARTS_WORTH_COMPACTING", 2)
    MergeFolder(spark, str(tmp_path)).merge(totals(spark, a=1, b=1, c=1))
    merge_folder = MergeFolder(spark, str(tmp_path))
    for batch in range(2):
        merge_folder.merge(totals(spark, a=1), progress=batch)
        merge_folder.compact(TOTALS)
    assert [Path(folder).name[0] for folder in merge_folder.folders_in_use()] == [
        "1",
        "4",
    ]
    merge_folder.compact(TOTALS, fully=True)
    assert sorted(path.name[0] for path in tmp_path.glob("totals/*")) == ["1", "4", "5"]
    reopened = MergeFolder(spark, str(tmp_path))
    assert (
        collect_sorted(reopened.read(TOTALS)) == [("a", 3), ("b", 1), ("c", 1)]
        and reopened.progress == 1
    )


def test_lineage_as_of_matches_point_in_time_rebuild(spark, odd_snapshot):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history_df = lineage_history(spark, odd_snapshot)
    for hour in (0, 1, 3, 4, 4.5, 9, 10):
        changes_sql = f"SELECT * FROM '{odd_snapshot}/script_changes.parquet' WHERE changed_at <= '{timestamp_at(hour)}'"
        rebuild_sql = expand_ctes(
            "SELECT source, target FROM incremental_lineage", script_changes=changes_sql
        )
        assert_matches_sql(
            lineage_as_of(history_df, timestamp_at(hour)), odd_snapshot, rebuild_sql
        )
