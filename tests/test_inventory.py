"""Test schema flattening and the column inventory of a live catalog."""

import json

import pytest

from lakedeps.functions.schema_json import schema_leaves
from lakedeps.plans.lineage_build import save_column_inventory
from lakedeps.sources import catalog
from tests.comparison import collect_sorted
from tests.odd_lake import make_df, schema, struct


def parse_leaf_columns(spark, *schema_jsons) -> list:
    rows = (
        make_df(spark, "text STRING", zip(schema_jsons))
        .select(schema_leaves("text"))
        .collect()
    )
    return [row[0] and [tuple(leaf) for leaf in row[0]] for row in rows]


def test_only_structs_are_flattened(spark):
    schema_json = schema(
        ("a.b", "decimal(12,2)"),
        (
            "Shïp",
            struct("Ciṭy", ("none", struct()), ("geo", struct(("lat", "double")))),
        ),
        ("items", {"type": "array", "elementType": struct("sku")}),
        ("tags", {"valueType": struct("v"), "type": "map", "keyType": "string"}),
    )
    expected = [
        ("a.b", "decimal(12,2)", 1),
        ("Shïp.Ciṭy", "string", 2),
        ("Shïp.geo.lat", "double", 3),
        ("items", "array", 1),
        ("tags", "map", 1),
    ]
    reformatted = (
        "\n" + json.dumps(json.loads(schema_json), indent=2, sort_keys=True) + "\r\n"
    )
    assert parse_leaf_columns(spark, schema_json, reformatted, schema()) == [
        expected,
        expected,
        [],
    ]


def test_json_like_names_and_metadata_do_not_affect_parsing(spark):
    field = {
        "metadata": {"type": "struct", "fields": [], "name": "x"},
        "name": '{"[',
        "type": "long",
    }
    assert parse_leaf_columns(
        spark, json.dumps({"fields": [field], "type": "struct"})
    ) == [[('{"[', "long", 1)]]


@pytest.mark.parametrize("depth", [120, 334, 700])
def test_deep_nesting(spark, depth):
    schema_json = (
        '{"type": "struct", "fields": [{"name": "é[", "type": ' * depth
        + '"long"'
        + "}]}" * depth
    )
    malformed_json = schema_json.replace('"long"', '"long" 1')
    assert parse_leaf_columns(spark, schema_json, schema_json[:-1], malformed_json) == [
        [(".".join(["é["] * depth), "long", depth)],
        None,
        None,
    ]


def test_malformed_or_non_struct_schemas_return_null(spark):
    # Each input is intentionally invalid.
    valid_json = schema("a", ("b", struct("c")))
    invalid_schemas = [
        *(valid_json[:length] for length in range(len(valid_json))),
        None,
        valid_json + " x",
        valid_json + "]",
        f"{valid_json}, {valid_json}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        '"string"',
        '{"type": "struct"}',
        '{"type": "struct", "fields": 1}',
        '{"type": "struct", "fields": [1]}',
        '{"type": "struct", "fields": [{"name": "a"}]}',
        '{"type": "struct", "fields": [{"type": "long"}]}',
        '{"type": "array", "elementType": "long"}',
        schema(("a", {"type": "struct"})),
    ]
    assert [
        text
        for text, leaves in zip(
            invalid_schemas, parse_leaf_columns(spark, *invalid_schemas), strict=True
        )
        if leaves is not None
    ] == []


@pytest.mark.parametrize("page", [2, 100])
def test_column_inventory_from_live_catalog(spark, monkeypatch, page):
    monkeypatch.setattr(catalog, "_TABLES_PER_PAGE", page)
    existing_dbs = [database.name for database in spark.catalog.listDatabases()]
    source_db = catalog.scratch_database(spark)
    output_db = catalog.scratch_database(spark)
    spark.sql(
        f"CREATE TABLE {source_db}.Orders (Id BIGINT, Ship STRUCT<Geo: STRUCT<Lat: DOUBLE>>) USING parquet"
    )
    spark.sql(f"CREATE VIEW {source_db}.kpi AS SELECT array(struct(1)) AS items")
    spark.sql(f"CREATE VIEW {source_db}.dropped AS SELECT 1 AS n")
    spark.sql(f"CREATE VIEW {source_db}.broken AS SELECT * FROM {source_db}.dropped")
    spark.sql(f"DROP VIEW {source_db}.dropped")
    spark.range(1).createOrReplaceTempView("temporary_view")

    assert collect_sorted(
        save_column_inventory(spark, output_db, exclude=existing_dbs)
    ) == [
        (source_db, "kpi", "items", f"{source_db}.kpi"),
        (source_db, "orders", "id", f"{source_db}.orders"),
        (source_db, "orders", "ship.geo.lat", f"{source_db}.orders"),
    ]
    assert collect_sorted(spark.table(f"{output_db}.unreadable_schemas")) == [
        (source_db, "broken")
    ]
