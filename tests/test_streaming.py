"""Streaming queries restart after each batch of input files and must not lose or duplicate records."""

import os
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakedeps.queries.sql import expand_ctes
from lakedeps.session import session_settings
from lakedeps.sources.keyed_tables import MergeFolder
from lakedeps.sources.snapshot import LAYER_FOLDERS, SCHEMAS
from lakedeps.streaming import activity, scripts
from lakedeps.streaming.runner import read_feed
from tests.comparison import assert_matches_sql, collect_sorted
from tests.odd_lake import (
    OBJECTS,
    RUNS,
    SCRIPT_CHANGES,
    STATEMENTS,
    TABLES,
    arrow_table,
    timestamp_at,
    make_df,
    write_files,
)


class LandingZone:
    def __init__(self, spark, base_dir: Path, table: str):
        self.table, self.folder = table, base_dir / table
        self.folder.mkdir()
        self.stream = read_feed(spark, table, str(self.folder))

    def land(self, rows: list[tuple]) -> None:
        pq.write_table(
            arrow_table(SCHEMAS[self.table], rows),
            self.folder / f"{uuid.uuid4()}.parquet",
        )


@pytest.fixture(autouse=True)
def few_state_stores_in_a_time_zone_with_a_gap(spark):
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    ):
        yield


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_file_lineage_processes_each_file_exactly_once(spark, tmp_path, output):
    root = tmp_path / "odd root+%"
    late_files = {
        "ddl/Bronze/twin.sql": b'from "erp".orders join erp.orders',
        "ddl/Gold/_v=1.sql": b"from gold.unfinished",
    }
    for files in (OBJECTS, late_files, {}):
        write_files(root, files)
        for name in files.keys() & late_files.keys():
            os.utime(root / name, (0, 86_400))
        script_stream = scripts.read_script_files(spark, LAYER_FOLDERS, str(root))
        scripts.start_file_lineage(script_stream, output).awaitTermination()
    assert collect_sorted(scripts.file_lineage(spark, output)) == [
        ("bronze.orders", "silver.[é]*", 1),
        ("bronze.orders", "silver.my table+1%20_old", 1),
        ("erp", "bronze.orders", 2),
    ]


@pytest.mark.parametrize("order", [1, -1])
def test_script_edges_reflect_latest_change_regardless_of_arrival_order(
    spark, odd_snapshot, tmp_path, output, order
):
    changes = LandingZone(spark, tmp_path, "script_changes")
    deployed_df = make_df(spark, "scripts", TABLES["scripts"])
    for rows in [SCRIPT_CHANGES[:8], SCRIPT_CHANGES[7:]][::order]:
        changes.land(rows)
        scripts.start_script_edges(
            deployed_df, changes.stream, output
        ).awaitTermination()
    expected_sql = expand_ctes(
        "SELECT path, source, target, change_id FROM version_edges WHERE is_last"
    )
    assert_matches_sql(scripts.script_edges(spark, output), odd_snapshot, expected_sql)


def test_layer_alerts_report_only_new_violations_without_duplicates(
    spark, tmp_path, output
):
    changes = LandingZone(spark, tmp_path, "script_changes")
    deployed_df, systems_df = (
        make_df(spark, name, TABLES[name]) for name in ("scripts", "source_systems")
    )
    for rows in (SCRIPT_CHANGES[:8], SCRIPT_CHANGES[8:]):
        changes.land(rows)
        scripts.start_layer_alerts(
            deployed_df, changes.stream, systems_df, output
        ).awaitTermination()
    assert collect_sorted(scripts.layer_alerts(spark, output)) == [
        (5, "ddl/Gold/new.sql", timestamp_at(3), "bronze.orders", "skips_silver"),
        (5, "ddl/Gold/new.sql", timestamp_at(3), "crm.x", "reads_source"),
        (9, "ddl/Silver/twin.sql", timestamp_at(4), "gold.late", "reads_later_layer"),
    ]


def test_hourly_reads_recover_from_failure_after_merge(
    spark, tmp_path, output, monkeypatch
):
    statements = LandingZone(spark, tmp_path, "statement_log")
    original_merge = MergeFolder.merge

    def merge_then_fail(folder, updates, progress):
        original_merge(folder, updates, progress)
        if progress == 0:
            raise OSError("stopped")

    statements.land(STATEMENTS[:5])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(MergeFolder, "merge", merge_then_fail)
        activity.start_hourly_reads(statements.stream, output).awaitTermination()
    statements.land(STATEMENTS[5:])
    activity.start_hourly_reads(statements.stream, output).awaitTermination()
    assert collect_sorted(activity.hourly_reads(spark, output)) == [
        ("gold.kpi", timestamp_at(2), 1, 0),
        ("gold.kpi", timestamp_at(4), 1, 0),
        ("gold.report", timestamp_at(2), 0, 1),
        ("gold.report", timestamp_at(25), 1, 0),
        ("gold.unknown", timestamp_at(1), 1, 0),
        ("silver.ring_a", timestamp_at(4), 1, 0),
        ("silver.sales", timestamp_at(1), 1, 0),
        ("silver.sales", timestamp_at(2), 1, 1),
        ("silver.sales", timestamp_at(3), 1, 0),
    ]


def test_reads_join_loads_regardless_of_arrival_order_or_salt_count_on_restart(
    spark, tmp_path, output
):
    statements = LandingZone(spark, tmp_path, "statement_log")
    runs = LandingZone(spark, tmp_path, "load_runs")
    for statement_rows, run_rows, num_salts in [
        (STATEMENTS[:5], RUNS[4:], 4),
        (STATEMENTS[5:], RUNS[:4], 1),
    ]:
        statements.land(statement_rows)
        runs.land(run_rows)
        activity.start_reads_during_load(
            statements.stream, runs.stream, output, salts=num_salts
        ).awaitTermination()
    assert collect_sorted(activity.reads_during_load(spark, output)) == [
        (1, 1, "silver.sales", "ann", timestamp_at(2.5)),
        (1, 2, "silver.sales", "ann", timestamp_at(2.5)),
        (3, 1, "silver.sales", None, timestamp_at(1)),
        (5, 14, "silver.ring_a", "etl", timestamp_at(4)),
        (7, 5, "gold.kpi", "etl", timestamp_at(2)),
    ]
