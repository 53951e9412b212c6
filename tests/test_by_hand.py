"""Test each report against hand-computed results on a small dataset with ties, nulls and duplicates."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakedeps.queries import all_queries
from tests.comparison import assert_same_rows, collect_sorted
from tests.odd_lake import (
    timestamp_at,
    change_row,
    schema,
    script_row,
    struct,
    write_snapshot,
)


def statement_row(
    statement_id: int,
    user: str | None,
    query: str | None,
    hour: float,
    status: str = "succeeded",
) -> tuple:
    return statement_id, user, query, status, timestamp_at(hour), timestamp_at(hour)


def run(
    run_id: int,
    table: str,
    start_hour: float,
    end_hour: float | None,
    status: str = "succeeded",
) -> tuple:
    return (
        run_id,
        table,
        timestamp_at(start_hour),
        None if end_hour is None else timestamp_at(end_hour),
        status,
    )


# Lineage: {erp, crm} -> bronze.t -> {silver.a, silver.b}; silver.a <-> silver.b (cycle); silver.a -> {gold.g, gold.h}.
TABLES = {
    "scripts": [
        script_row(
            "bronze.t",
            'from erp.t join "erp".t join sysdate join x join x join a.b.c',
            "ops",
        ),
        script_row("bronze.u", "from crm.t"),
        script_row(
            "silver.a", "select id from bronze.t join silver.b join silver.a", "sales"
        ),
        script_row("silver.b", "select * from bronze.t join silver.a join staging.s"),
        script_row("silver.B", None),
        script_row(
            "gold.g", "select home from silver.a join silver.lost join [bronze].t", "bi"
        ),
        script_row("gold.h", "from silver.lost join silver.a -- id"),
    ],
    "job_scripts": [
        (
            "jobs/1.sql",
            "select id into #t from silver.a\nGO\ninsert into gold.n (k, one) select *, 1 from #t",
        ),
        ("jobs/2.sql", None),
    ],
    "table_schemas": [
        *[("Bronze", "T", False, schema(("ID", "long")))] * 2,
        ("silver", "a", False, schema(("id", "integer"), ("home", struct("city")))),
        ("silver", "b", False, None),
    ],
    "column_reviews": [
        (1, "Bronze.T", "id", False, timestamp_at(1)),
        *[(2, "bronze.t", "ID", True, timestamp_at(1))] * 2,
    ],
    "source_systems": [("erp", "erp", False), ("hr", None, True)],
    "script_changes": [
        change_row(3, "put", "gold.h", "select 1 from silver.lost join silver.a", 2, 1),
        *[change_row(1, "put", "gold.h", "FROM silver.lost JOIN silver.a", 2, 5)] * 2,
        change_row(4, "put", "gold.h", "from silver.b join silver.a", 3, 3),
        change_row(5, "delete", "bronze.u", "from crm.t", 1, 1),
        change_row(6, "delete", "gold.never", None, 1, 1),
        change_row(7, "put", "silver.B", None, 1, 1),
        change_row(8, "put", "gold.H", "from silver.b", 1, 1),
    ],
    "schema_changes": [
        (
            1,
            "SILVER",
            "a",
            "put",
            schema("Id", "town"),
            timestamp_at(2),
            timestamp_at(2),
        ),
        (2, "silver", "a", "delete", None, timestamp_at(1), timestamp_at(9)),
        (3, "bronze", "t", "put", "{", timestamp_at(1), timestamp_at(1)),
    ],
    "statement_log": [
        *[
            statement_row(
                1,
                "ann",
                "insert into gold.g select id from silver.a join silver.a join bronze.u",
                2,
            )
        ]
        * 2,
        statement_row(2, "Ann", "insert into gold.g select 1 from silver.a", 1),
        statement_row(3, None, "create table sandbox.x as select * from silver.a", 3),
        statement_row(
            4, "bob", "insert into gold.h select 1 from silver.b", 4, "failed"
        ),
        statement_row(5, "bob", None, 5),
    ],
    "load_runs": [
        *[run(1, "Bronze.T", 0, 1)] * 2,
        run(2, "silver.a", 1, 3),
        run(3, "gold.g", 3, 4),
        run(4, "silver.b", 4.5, 5),
        run(5, "bronze.t", 4.5, 5),
        run(6, "gold.h", 6, None),
        *(run(7, "silver.a", 25, None, "failed"), run(8, "gold.g", 25, None, "failed")),
        *(
            run(9, "gold.h", 25, None, "failed"),
            run(10, "gold.h", 25, None, "cancelled"),
        ),
        *(
            run(11, "silver.a", 50, None, "failed"),
            run(12, "silver.b", 50, None, "failed"),
        ),
        run(13, "gold.unknown", 50, None, "failed"),
    ],
    "manual_runs": [
        run(20, "gold.g", 0.5, 0.75),
        run(21, "gold.h", 1, 1.5, "failed"),
        run(22, "gold.h", 2, 1),
    ],
}

EXPECTED = {
    "audit_scripts": [
        ("bronze", 2, 2, 2, 2, True),
        ("silver", 3, 3, 2, 3, False),
        ("gold", 2, 2, 2, 2, True),
    ],
    "rejected_references": [
        ("ddl/Bronze/t.sql", "bronze", "sysdate", "stop_word", 1),
        ("ddl/Bronze/t.sql", "bronze", "x", "unqualified", 2),
        ("ddl/Bronze/t.sql", "bronze", "a.b.c", "too_many_dots", 1),
        ("ddl/Silver/b.sql", "silver", "staging.s", "outside_lake", 1),
        ("ddl/Gold/g.sql", "gold", "[bronze].t", "outside_lake", 1),
    ],
    "dangling_references": [("silver.lost", 2, "gold.g")],
    "resolved_lineage": [
        *(("bronze.t", target, False) for target in ("silver.a", "silver.b")),
        *(
            ("silver.a", target, False)
            for target in ("silver.a", "silver.b", "gold.g", "gold.h")
        ),
        ("silver.b", "silver.a", False),
        ("bronze.t", "gold.g", True),
    ],
    "script_name_collisions": [
        ("ddl/Silver/B.sql", "silver.b", 2, 2),
        ("ddl/Silver/b.sql", "silver.b", 2, 2),
    ],
    "bronze_name_mismatches": [("ddl/Bronze/u.sql", "bronze.u", "bronze.t", False, 0)],
    "edge_evidence": [
        ("erp", "bronze.t", "ddl/Bronze/t.sql", "ops", 2, 1),
        ("crm", "bronze.t", "ddl/Bronze/u.sql", None, 1, 1),
        ("bronze.t", "silver.a", "ddl/Silver/a.sql", "sales", 1, 1),
        ("silver.b", "silver.a", "ddl/Silver/a.sql", "sales", 1, 2),
        ("silver.a", "silver.a", "ddl/Silver/a.sql", "sales", 1, 3),
        ("bronze.t", "silver.b", "ddl/Silver/b.sql", None, 1, 1),
        ("silver.a", "silver.b", "ddl/Silver/b.sql", None, 1, 2),
        ("silver.a", "gold.g", "ddl/Gold/g.sql", "bi", 1, 1),
        ("silver.lost", "gold.g", "ddl/Gold/g.sql", "bi", 1, 2),
        ("silver.lost", "gold.h", "ddl/Gold/h.sql", None, 1, 1),
        ("silver.a", "gold.h", "ddl/Gold/h.sql", None, 1, 2),
    ],
    "top_dependencies": [
        ("source", 1, "crm", 1, 0.5),
        ("source", 2, "erp", 1, 0.5),
        ("bronze", 1, "bronze.t", 2, 1.0),
        ("silver", 1, "silver.a", 3, 3 / 6),
        ("silver", 2, "silver.lost", 2, 2 / 6),
        ("silver", 3, "silver.b", 1, 1 / 6),
    ],
    "layer_flow_matrix": [
        *(("source", target, 2, 2, 1) for target in ("bronze", "all")),
        *(("bronze", target, 2, 1, 2) for target in ("silver", "all")),
        *((source, "gold", 4, 2, 2) for source in ("silver", "all")),
        ("silver", "silver", 3, 2, 2),
        ("silver", "all", 7, 3, 4),
        ("all", "bronze", 2, 2, 1),
        ("all", "silver", 5, 3, 2),
        ("all", "all", 11, 6, 5),
    ],
    "source_system_summary": [
        ("erp", True, "erp", False, 2, 1, 1),
        ("crm", False, None, None, 1, 1, 1),
        ("hr", True, None, True, 0, 0, 0),
    ],
    "tables_with_same_inputs": [("gold.g", "gold.g", 2, 2), ("gold.h", "gold.g", 2, 2)],
    "table_usage": [
        ("silver.a", 3, 2, timestamp_at(3)),
        ("bronze.u", 1, 1, timestamp_at(2)),
        *(
            (table, 0, 0, None)
            for table in ("bronze.t", "silver.b", "gold.g", "gold.h")
        ),
    ],
    "observed_lineage": [
        ("silver.a", "gold.g", 2, timestamp_at(1), timestamp_at(2)),
        ("bronze.u", "gold.g", 1, timestamp_at(2), timestamp_at(2)),
        ("silver.a", "sandbox.x", 1, timestamp_at(3), timestamp_at(3)),
    ],
    "declared_vs_observed": [
        ("silver.a", "gold.g", "both", 2, timestamp_at(2)),
        ("bronze.u", "gold.g", "observed_only", 1, timestamp_at(2)),
        ("silver.lost", "gold.g", "declared_only", 0, None),
    ],
    "column_dictionary": [
        ("id", 2, 2, 2, "integer", 1),
        ("home.city", 1, 1, 1, "string", 0),
    ],
    "column_usage": [
        ("bronze.t", "id", 2, 1, 1),
        ("silver.a", "id", 3, 0, 1),
        ("silver.a", "home.city", 3, 1, 1),
    ],
    "job_column_lineage": [
        ("jobs/1.sql", "gold.n", "k", "silver.a", "id", "copy", True),
        ("jobs/1.sql", "gold.n", "one", None, None, "constant", False),
    ],
    "sensitive_data_access": [
        ("ann", "silver.a", "id", 1, 1, timestamp_at(2)),
        (None, "silver.a", "id", 1, 0, timestamp_at(3)),
    ],
    "schema_drift": [
        ("silver.a", "id", "retyped", "integer", "string"),
        ("silver.a", "home.city", "removed", "string", None),
        ("silver.a", "town", "added", None, "string"),
    ],
    "lineage_diff": [
        ("silver.lost", "gold.h", "removed", 1, "ddl/Gold/h.sql"),
        ("crm", "bronze.t", "removed", 1, "ddl/Bronze/u.sql"),
        ("silver.b", "gold.h", "added", 2, "ddl/Gold/H.sql"),
    ],
    "classify_script_changes": [
        (1, "ddl/Gold/h.sql", "cosmetic", 0, 0),
        (3, "ddl/Gold/h.sql", "logic", 0, 0),
        (4, "ddl/Gold/h.sql", "rewired", 1, 1),
        (5, "ddl/Bronze/u.sql", "deleted", 0, 1),
        (6, "ddl/Gold/never.sql", "ignored", 0, 0),
        (7, "ddl/Silver/B.sql", "unchanged", 0, 0),
        (8, "ddl/Gold/H.sql", "created", 1, 0),
    ],
    "critical_path": [
        *((system, 0, 0, 0, 0) for system in ("erp", "crm")),
        ("bronze.t", 3_600, 0, 3_600, 0),
        ("silver.a", 7_200, 3_600, 12_600, 0),
        ("silver.b", 1_800, 3_600, 12_600, 0),
        ("gold.g", 3_600, 12_600, 16_200, 0),
        ("gold.h", 0, 12_600, 12_600, 3_600),
        ("silver.lost", 0, 0, 0, 12_600),
        ("bronze.u", 0, 0, 0, 16_200),
    ],
    "stale_tables": [
        ("silver.a", timestamp_at(3), "bronze.t", timestamp_at(5)),
        ("gold.g", timestamp_at(4), "bronze.t", timestamp_at(5)),
    ],
    "failure_root_causes": [
        (timestamp_at(25).date(), "silver.a", 1, 1),
        (timestamp_at(50).date(), "gold.unknown", 0, 0),
    ],
    "load_provenance": [
        (1, "bronze.t", 0, 2, 1, timestamp_at(0)),
        (2, "silver.a", 1, 1, 1, timestamp_at(0)),
        (3, "gold.g", 1, 1, 1, timestamp_at(0)),
        (4, "silver.b", 2, 0, 1, timestamp_at(0)),
        (5, "bronze.t", 0, 2, 5, timestamp_at(4.5)),
        (20, "gold.g", 0, 2, 20, timestamp_at(0.5)),
    ],
    "load_cost_allocation": [
        *((system, None, 0, 1, 0.0) for system in ("erp", "crm")),
        ("bronze.t", "ops", 5_400, 1, 5_400.0),
        ("silver.a", "sales", 9_000, 2, 14_400.0),
        ("gold.g", "bi", 4_500, 0, 11_700.0),
        ("gold.h", None, 1_800, 0, 9_000.0),
        ("silver.lost", None, 0, 2, 0.0),
        ("bronze.u", None, 0, 0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    snapshot_dir = write_snapshot(tmp_path_factory.mktemp("by_hand"), TABLES)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_sorted(query(spark, snapshot_dir)),
                all_queries()[name],
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
