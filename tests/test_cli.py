"""Test the command-line interface."""

from pathlib import Path

import pytest

from lakedeps.cli import main
from lakedeps.queries import all_queries
from lakedeps.queries.build import table_lineage
from lakedeps.queries.overview import owner_dependencies
from lakedeps.queries.quality import script_catalog_gaps
from lakedeps.streaming.scripts import file_lineage
from tests.comparison import collect_sorted
from tests.odd_lake import make_df

FOLDER_ARGS = ["--bronze", "ddl/Bronze", "--silver", "ddl/Silver", "--gold", "ddl/Gold"]


def test_watch_files_on_mirror_matches_build_lineage(
    spark, script_files, odd_snapshot, tmp_path
):
    mirror_dir = str(tmp_path / "mirror")
    watch_output_dir = str(tmp_path / "watched")
    main(["mirror", "--root", script_files, "--prefix", "ddl/", "--output", mirror_dir])
    output_args = ["--database", "from_cli", "--location", str(tmp_path / "database")]
    main(
        [
            "build",
            "--root",
            script_files,
            *FOLDER_ARGS,
            *output_args,
            "--listing",
            f"{odd_snapshot}/table_schemas.parquet",
        ]
    )
    main(
        [
            "watch-files",
            "--root",
            mirror_dir,
            *FOLDER_ARGS,
            "--output",
            watch_output_dir,
        ]
    )
    batch_edges = collect_sorted(spark.table("from_cli.dl_table_lineage"))
    assert (
        len(batch_edges) == 7
        and collect_sorted(file_lineage(spark, watch_output_dir).drop("script_count"))
        == batch_edges
    )


def test_query_accepts_options_as_flags(spark, odd_snapshot, tmp_path, capsys):
    main(
        [
            "query",
            "preview_dependencies",
            "--snapshot",
            odd_snapshot,
            "--n",
            "1",
            "--output",
            str(tmp_path / "rows"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 3
    main(
        [
            "query",
            "downstream_impact",
            "--snapshot",
            odd_snapshot,
            "--start",
            "silver.twin",
        ]
    )
    assert "silver.twin > gold.report" in capsys.readouterr().out


def test_snapshot_command_writes_queryable_snapshot(spark, script_files, tmp_path):
    owners_path = str(tmp_path / "owners")
    args_file = tmp_path / "settings"
    snapshot_dir = str(tmp_path / "snapshot")
    owner_rows = [
        ("ddl/Gold/Kpi.sql", "b"),
        ("ddl/Gold/Kpi.sql", "c"),
        ("ddl/Silver/Sales.sql", "a"),
        ("gone.sql", "d"),
    ]
    make_df(spark, "path STRING, owner_team STRING", owner_rows).write.parquet(
        owners_path
    )
    args_file.write_text("\n".join([f"--root={script_files}", *FOLDER_ARGS]))
    main(
        ["snapshot", f"@{args_file}", "--owners", owners_path, "--output", snapshot_dir]
    )
    assert table_lineage(spark, snapshot_dir).count() == 7
    assert collect_sorted(owner_dependencies(spark, snapshot_dir)) == [
        ("a", "b", 1, 1, 1, False)
    ]
    assert collect_sorted(
        script_catalog_gaps(spark, snapshot_dir).groupBy("gap").count()
    ) == [("not_deployed", 5)]


def test_docs_have_section_for_every_query():
    lines = (
        (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8").splitlines()
    )
    assert [line.strip("# `") for line in lines if line.startswith("### ")] == list(
        all_queries()
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert all_queries().keys() <= set(capsys.readouterr().out.split())
