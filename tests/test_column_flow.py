"""Test column-level lineage across scripts."""

import pytest

from lakedeps.operators import inventory
from lakedeps.queries import columns
from tests.comparison import collect_sorted
from tests.odd_lake import timestamp_at, schema, script_row, struct, write_snapshot

TABLES = {
    "scripts": [
        script_row("bronze.people", "select id, Email, home from crm.people"),
        script_row(
            "silver.people",
            "select p.id, lower(p.email) as contact, p.home.city, p.gone from bronze.people p",
        ),
        script_row(
            "silver.people.sql",
            "select id from gold.reach union all select id from silver.people",
        ),
        script_row(
            "gold.reach",
            "with c as (select * from silver.people) select id, contact || city as key, 1 n from c",
        ),
        script_row("gold.unread", None),
    ],
    "table_schemas": [
        (
            "bronze",
            "people",
            False,
            schema("id", "email", ("home", struct("city", "street"))),
        ),
        ("Silver", "People", False, schema("id", "contact", "city")),
        ("Silver", "People", False, schema("id", "contact", "city")),
        ("gold", "reach", False, None),
    ],
    "column_reviews": [
        (1, "Bronze.People", "EMAIL", True, timestamp_at(1)),
        (2, "bronze.people", "id", True, timestamp_at(1)),
        (3, "bronze.people", "id", False, timestamp_at(2)),
        (4, "bronze.people", "home.street", True, timestamp_at(2)),
    ],
}


@pytest.fixture(scope="module")
def lake(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("flow"), TABLES)


def test_column_origins_resolve_through_renames_expressions_and_cycles(spark, lake):
    assert collect_sorted(
        columns.column_origins(spark, lake, prefix="").filter(
            "full_name != 'bronze.people'"
        )
    ) == [
        ("gold.reach", "id", "crm.people", "id", 3),
        ("gold.reach", "key", "crm.people", "email", 3),
        ("gold.reach", "key", "crm.people", "home", 3),
        ("silver.people", "city", "crm.people", "home", 2),
        ("silver.people", "contact", "crm.people", "email", 2),
        ("silver.people", "gone", "bronze.people", "gone", 1),
        ("silver.people", "id", "crm.people", "id", 2),
    ]


def test_sensitivity_propagates_to_derived_columns(spark, lake):
    assert collect_sorted(columns.derived_sensitive_columns(spark, lake)) == [
        ("gold.reach", "key", "bronze.people", "email", 2, True),
        ("silver.people", "city", "bronze.people", "home", 1, True),
        ("silver.people", "contact", "bronze.people", "email", 1, True),
    ]


def test_missing_columns_are_reported_only_for_parseable_schemas(spark, lake):
    missing = columns.missing_input_columns(spark, lake)
    assert collect_sorted(missing) == [
        ("ddl/Silver/people.sql", "bronze.people", "gone", 1)
    ]


def test_temp_views_with_same_name_are_scoped_per_script(spark, tmp_path):
    sql_template = "create temp view tmp as select {} as v from bronze.people; create table {} as select v from tmp"
    scripts = [
        script_row(table, sql_template.format(column, table))
        for table, column in (("gold.a", "email"), ("gold.b", "id"))
    ]
    lake = write_snapshot(tmp_path, {**TABLES, "scripts": scripts})
    assert collect_sorted(columns.column_origins(spark, lake)) == [
        ("gold.a", "v", "bronze.people", "email", 1),
        ("gold.b", "v", "bronze.people", "id", 1),
    ]
    derived = columns.derived_sensitive_columns(spark, lake)
    assert collect_sorted(derived) == [
        ("gold.a", "v", "bronze.people", "email", 1, True)
    ]


def test_column_edges_plan_has_no_window_operator(spark, lake, checkpointed):
    columns.derived_sensitive_columns(spark, lake)
    edges = next(df for df in checkpointed if df.columns == ["source", "target"])
    assert "Window" not in edges._jdf.queryExecution().optimizedPlan().toString()


def test_only_schemas_with_candidate_missing_columns_are_fully_parsed(
    spark, lake, monkeypatch
):
    original_catalog_tables = inventory.catalog_tables
    parsed_tables = []

    def catalog_tables_spy(listing):
        parsed_tables.extend(collect_sorted(listing.select("db_name", "table_name")))
        return original_catalog_tables(listing)

    monkeypatch.setattr(inventory, "catalog_tables", catalog_tables_spy)
    assert columns.missing_input_columns(spark, lake).count() == 1
    assert parsed_tables == [("bronze", "people"), ("gold", "reach")]
