"""Test release checks and table renames against hand-computed expected results."""

import hashlib

import pytest

from lakedeps.cli import main
from lakedeps.plans.rename import rename_table, run_rename_job
from lakedeps.sources.snapshot import LAYER_FOLDERS
from tests.comparison import collect_sorted
from tests.odd_lake import (
    timestamp_at,
    change_row,
    schema,
    script_row,
    struct,
    write_files,
    write_snapshot,
)

DEPLOYED_TABLES = {
    "scripts": [
        script_row(
            "silver.a",
            "select id, home from bronze.t join bronze.none join bronze.bare",
        ),
        script_row("silver.b", "select id from silver.a join gold.g"),
        script_row("silver.B", None),
        script_row("gold.g", "select 1 from silver.going join bronze.dropped"),
        script_row("silver.going", ""),
    ],
    "table_schemas": [
        ("Bronze", "T", False, schema("id", "unused", ("home", struct("city")))),
        ("bronze", "bare", False, schema()),
        ("bronze", "dropped", False, schema("x")),
    ],
}

# In each template, a pair of @ characters delimits a reference to silver.old. The invalid bytes are synthetic.
TABLE_REFERENCE_TEMPLATES = [
    'select * from @Silver.OLD@ join @"silver" . `old`@ o, @[silver].[old]@; drop table if exists @`silver.old`@',
    "select @silver.old@.day, @silver.old@.* from(@silver.old@) where extract(year from @silver.old@.day) > 1",
    "\ufeffinsert into @silver.old@ select 1 from a,@silver.old@\r\njoin/**/@silver.old@\xa0x -- caf\udce9",
    "select 'silver.old', 'C:\\' from /* /* */ silver.old */ @silver.old@ # silver.old\n#silver.old",
    "from lake.silver.old join silver.old_2 join quicksilver.old join silver.old.part join ${env}.silver.old",
    "select silver.old from @silver.old@ silver",
]


def run_release_check(spark, base_dir, database: str, **changes) -> list[tuple]:
    snapshot_path = write_snapshot(base_dir, {**DEPLOYED_TABLES, **changes})
    main(
        [
            "check-release",
            "--snapshot",
            snapshot_path,
            "--database",
            database,
            "--location",
            str(base_dir / "database"),
        ]
    )
    return collect_sorted(spark.table(f"{database}.release_faults"))


def test_release_with_new_faults_fails_and_reports_all_faults(spark, tmp_path):
    script_changes = [
        change_row(
            1,
            "put",
            "silver.a",
            "select id, home from bronze.t join silver.b join silver.a",
            2,
            2,
        ),
        change_row(2, "put", "silver.a", "from gold.in_between", 1, 9),
        change_row(3, "delete", "silver.going", None, 2, 2),
        change_row(3, "delete", "silver.going", None, 2, 2),
        change_row(4, "delete", "silver.B", None, 2, 2),
    ]
    schema_changes = [
        (1, "bronze", "t", "put", schema("ID"), timestamp_at(1), timestamp_at(1)),
        (2, "bronze", "dropped", "delete", None, timestamp_at(1), timestamp_at(1)),
    ]
    with pytest.raises(SystemExit):
        run_release_check(
            spark,
            tmp_path,
            "failing",
            script_changes=script_changes,
            schema_changes=schema_changes,
        )
    assert collect_sorted(spark.table("failing.release_faults")) == [
        ("collision", "silver.b", "ddl/Silver/B.sql", "mended"),
        ("collision", "silver.b", "ddl/Silver/b.sql", "mended"),
        ("cycle", "silver.a", "silver.b", "introduced"),
        ("cycle", "silver.b", "silver.a", "introduced"),
        ("dangling", "gold.g", "bronze.dropped", "introduced"),
        ("dangling", "gold.g", "silver.going", "introduced"),
        ("dangling", "silver.a", "bronze.bare", "mended"),
        ("dangling", "silver.a", "bronze.none", "mended"),
        ("layer", "gold.g", "bronze.dropped", "standing"),
        ("layer", "silver.b", "gold.g", "standing"),
        ("lost_column", "silver.a", "bronze.t.home.city", "introduced"),
    ]


def test_preexisting_faults_do_not_fail_release(spark, tmp_path):
    assert {row[-1] for row in run_release_check(spark, tmp_path, "passing")} == {
        "standing"
    }
    assert collect_sorted(spark.table("passing.release_status")) == [(False, 0, 0, 6)]


@pytest.mark.parametrize(
    "marked", TABLE_REFERENCE_TEMPLATES, ids=range(len(TABLE_REFERENCE_TEMPLATES))
)
def test_rename_replaces_only_table_references_and_is_idempotent(marked):
    segments = marked.encode("utf-8", "surrogateescape").split(b"@")
    patched = b"Silver.New".join(segments[::2])
    assert rename_table(b"".join(segments), "silver.old", "Silver.New") == (
        len(segments) // 2,
        patched,
    )
    assert rename_table(patched, "silver.old", "Silver.New") == (0, patched)


def test_rename_job_writes_only_patched_files_and_preserves_originals(spark, tmp_path):
    files = {
        "ddl/Bronze/other.sql": b"-- silver.old",
        "ddl/Silver/Old.sql": b"create table silver.old -- \xff",
        "ddl/Gold/_a+b.sql": b"from SILVER.OLD join silver.old",
        "ddl/Gold/archive/x.sql": b"from silver.old",
    }
    root = write_files(tmp_path / "store", files)
    output_dir = tmp_path / "patched"
    report_df = run_rename_job(
        spark, LAYER_FOLDERS, "silver.old", "gold.n", str(output_dir), root=root
    )
    gold_sql = b"from gold.n join gold.n"
    silver_sql = b"create table gold.n -- \xff"
    assert collect_sorted(report_df) == [
        (
            "ddl/Gold/_a+b.sql",
            2,
            len(gold_sql),
            hashlib.sha256(gold_sql).hexdigest(),
            False,
        ),
        (
            "ddl/Silver/Old.sql",
            1,
            len(silver_sql),
            hashlib.sha256(silver_sql).hexdigest(),
            True,
        ),
    ]
    assert [path.read_bytes() for path in sorted(output_dir.rglob("*.sql"))] == [
        gold_sql,
        silver_sql,
    ]
    assert all(
        (tmp_path / "store" / name).read_bytes() == content
        for name, content in files.items()
    )
    with pytest.raises(ValueError, match="original"):
        run_rename_job(
            spark, LAYER_FOLDERS, "silver.old", "gold.n", root + "/", root=root
        )
