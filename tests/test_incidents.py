"""Test load incident reports against hand-computed results for one day of runs."""

import pytest

from lakedeps.queries import incidents
from tests.comparison import collect_sorted
from tests.odd_lake import timestamp_at, change_row, script_row, write_snapshot


def read(
    statement_id: int, user: str | None, hour: float, status: str = "succeeded"
) -> tuple:
    return (
        statement_id,
        user,
        "select 1 from gold.kpi",
        status,
        timestamp_at(hour),
        timestamp_at(hour),
    )


TABLES = {
    "scripts": [
        script_row("gold.kpi", "from silver.sales join silver.rates join gold.kpi"),
        script_row("silver.sales", "from bronze.orders"),
    ],
    "load_runs": [
        (1, "silver.sales", timestamp_at(0), timestamp_at(3), "failed"),
        (2, "Silver.Sales", timestamp_at(1), timestamp_at(2), "succeeded"),
        (3, "silver.rates", timestamp_at(0), timestamp_at(1), "succeeded"),
        (4, "silver.rates", timestamp_at(0.5), None, "running"),
        (5, "gold.kpi", timestamp_at(1), timestamp_at(4), "succeeded"),
        (6, "gold.kpi", timestamp_at(3.5), timestamp_at(7), "cancelled"),
        (7, "GOLD.KPI", timestamp_at(5), timestamp_at(6), "failed"),
        (7, "GOLD.KPI", timestamp_at(5), timestamp_at(6), "failed"),
        (8, "gold.kpi", timestamp_at(8), timestamp_at(9), "failed"),
        (9, "gold.kpi", timestamp_at(9), timestamp_at(10), "succeeded"),
    ],
    "statement_log": [
        *(
            read(1, "ann", 5.5),
            read(2, "ann", 6),
            read(2, "ann", 6),
            read(3, None, 7.5),
        ),
        *(read(4, "bob", 8, "failed"), read(5, "bob", 10)),
    ],
    "script_changes": [
        change_row(1, "put", "silver.rates", "", 1, 1),
        change_row(2, "put", "gold.Kpi", "", 5, 5),
        change_row(3, "put", "gold.kpi", "", 2, 6),
        change_row(4, "put", "bronze.orders", "", 3, 6),
        change_row(5, "put", "silver.sales", "", 7, 7),
    ],
    "schema_changes": [
        (1, "Silver", "SALES", "delete", None, timestamp_at(4), timestamp_at(30))
    ]
    * 2,
}


@pytest.fixture(scope="module")
def lake(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("incidents"), TABLES)


def test_early_load_is_matched_to_unfinished_upstream_run(spark, lake):
    assert collect_sorted(incidents.loads_before_inputs(spark, lake)) == [
        (5, "gold.kpi", timestamp_at(1), "silver.sales", 1, timestamp_at(3))
    ]


def test_reads_are_attributed_to_latest_succeeded_or_failed_run(spark, lake):
    assert collect_sorted(incidents.reads_after_failed_load(spark, lake)) == [
        (7, "gold.kpi", timestamp_at(6), 2, 1, timestamp_at(7.5))
    ]


def test_failure_suspects_are_latest_related_changes_before_first_failure(spark, lake):
    assert collect_sorted(incidents.failure_suspects(spark, lake)) == [
        (
            7,
            "gold.kpi",
            timestamp_at(5),
            timestamp_at(1),
            "gold.kpi",
            "script",
            2,
            "put",
            timestamp_at(5),
        ),
        (
            7,
            "gold.kpi",
            timestamp_at(5),
            timestamp_at(1),
            "silver.sales",
            "schema",
            1,
            "delete",
            timestamp_at(4),
        ),
    ]
