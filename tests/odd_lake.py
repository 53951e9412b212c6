"""A small data lake of edge-case rows. All data is synthetic, and malformed text is intentional."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lakedeps.sources.snapshot import SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def arrow_table(schema: str, rows) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from rows. `schema` is either a DDL string or a snapshot table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_snapshot(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_files(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp `hours` after midnight on the day European DST starts (02:00 skips to 03:00)."""
    return datetime(2026, 3, 29) + timedelta(hours=hours)


def script_row(table: str, query: str | None, owner: str | None = None) -> tuple:
    layer, name = table.split(".", 1)
    return (
        f"ddl/{layer.capitalize()}/{name}.sql",
        layer,
        query,
        owner,
        "" if layer == "bronze" else " ",
    )


def change_row(
    change_id: int,
    op: str,
    table: str,
    query: str | None,
    changed_hour: float,
    logged_hour: float,
) -> tuple:
    return (
        change_id,
        *script_row(table, query)[:2],
        op,
        query,
        timestamp_at(changed_hour),
        timestamp_at(logged_hour),
    )


def struct(*fields: str | tuple) -> dict:
    """Build a struct type from (name, type) pairs or bare field names, which default to string."""
    pairs = [(field, "string") if isinstance(field, str) else field for field in fields]
    return {
        "type": "struct",
        "fields": [
            {"name": name, "type": data_type, "nullable": True}
            for name, data_type in pairs
        ],
    }


def schema(*fields: str | tuple) -> str:
    return json.dumps(struct(*fields), ensure_ascii=False)


_WIDE_COLUMNS = [f"c{i}" for i in range(8)]
_ORDERS_SCHEMA = schema(
    ("Id", "long"), "email", "Größe", ("ship", struct("city", ("geo", struct("lat"))))
)
_KPI_SQL = "create table if not exists gold.kpi select email from silver.ring_b join bronze.orders"
_RING_B_SQL = "merge into silver.other using x; select email from silver.ring_a"

SCRIPTS = [
    script_row(
        "bronze.calendar",
        'create table bronze.calendar as select extract(y from SYSDATE) from "ERP"."CALENDAR"',
        "a",
    ),
    script_row(
        "bronze.Orders",
        'insert into `bronze`.orders select * from erp.orders join "erp".orders join crm.orders',
        "a",
    ),
    script_row(
        "bronze.cust",
        "select email from crm.customer join a.b.c join dual join silver.sales join erp. join .x",
        "b",
    ),
    script_row("bronze.customer", None),
    script_row("bronze.empty", "", "b"),
    script_row(
        "silver.sales",
        "create view silver.Sales as select Email, ship from bronze.orders join bronze.calendar",
        "b",
    ),
    script_row(
        "silver.SALES",
        "/* twin */ CREATE VIEW silver.sales AS SELECT email, ship FROM bronze.orders JOIN bronze.calendar",
    ),
    script_row(
        "silver.sales.sql",
        "select o.* from bronze.cust join silver.sales join bronze.cust",
        "c",
    ),
    script_row(
        "silver.twin",
        "select distinct * from bronze.calendar\r\n# from gold.x\njoin bronze.orders join bronze.cust",
        "a",
    ),
    script_row(
        "silver.ring_a",
        "select email from silver.ring_b join silver.sales join gold.kpi join [erp].x",
        "a",
    ),
    script_row("silver.ring_b", _RING_B_SQL, "c"),
    script_row(
        "silver.données +1%",
        "select `größe` from bronze.orders, bronze.calendar join lake.silver.sales",
        "c",
    ),
    script_row(
        "silver.İΣ",
        'from "bronze"."orders" join `silver`.`sales`,reporting.r join staging.t -- ΟΔΟΣ',
        "",
    ),
    script_row("gold.kpi", _KPI_SQL, "b"),
    script_row(
        "gold.report",
        "select amount from gold.kpi join silver.sales join silver.sale join silver.twin",
        "c",
    ),
    script_row(
        "gold._typos",
        "from silver.twins join silver.rïng_a join rosegold.x join silver.nothing_like_it",
        "a",
    ),
    script_row("gold.loop", "insert overwrite table from gold.loop"),
    script_row("gold.blank", " -- only a comment\n/* unclosed"),
]

LISTING = [
    ("bronze", "Orders", False, _ORDERS_SCHEMA),
    ("bronze", "Orders", False, _ORDERS_SCHEMA),
    ("Bronze", "orders", False, schema(("id", "integer"), "EMAIL", "email")),
    (
        "bronze",
        "calendar",
        False,
        json.dumps(struct("day", ("none", struct())), indent=2, sort_keys=True),
    ),
    ("bronze", "cust", False, schema("email")[:-5]),
    (
        "silver",
        "sales",
        False,
        schema(("id", "string"), "email", "ship.city", ("amount", "decimal(18,2)")),
    ),
    (
        "silver",
        "ring_a",
        False,
        schema("email", ("tags", {"type": "array", "elementType": struct("x")})),
    ),
    ("silver", "ring_b", False, schema("email")),
    ("silver", "twin", False, schema(*_WIDE_COLUMNS)),
    ("silver", "orphan", False, None),
    ("gold", "kpi", False, schema("email", *_WIDE_COLUMNS, "extra")),
    ("gold", "report", False, schema(*reversed(_WIDE_COLUMNS))),
    ("gold", "loop", False, schema()),
    ("reporting", "r", False, '{"type": "array", "elementType": "string"}'),
    ("staging_eu", "t", False, schema(*_WIDE_COLUMNS, "more")),
    ("staging", "t", False, schema(*_WIDE_COLUMNS)),
    ("default", "t", False, schema("x")),
    ("", "scratch", True, schema("x")),
]

SCRIPT_CHANGES = [
    change_row(1, "put", "silver.twin", "select 1 from bronze.orders", 1, 1),
    change_row(2, "delete", "silver.twin", "select 1 from bronze.ignored", 5, 5),
    change_row(3, "put", "gold.kpi", _KPI_SQL.upper() + ";", 2, 6),
    change_row(4, "delete", "gold.never", None, 2, 6),
    change_row(
        5, "put", "gold.new", "from silver.sales join bronze.orders join crm.x", 3, 7
    ),
    change_row(6, "delete", "gold.new", None, 3, 7),
    change_row(7, "delete", "silver.ring_b", None, 4, 8),
    change_row(8, "put", "bronze.customer", None, 4, 8),
    change_row(9, "put", "silver.twin", "from gold.late", 4, 30),
    change_row(
        5, "put", "gold.new", "from silver.sales join bronze.orders join crm.x", 3, 7
    ),
    change_row(10, "put", "silver.ring_b", _RING_B_SQL, 9, 31),
    change_row(
        11, "put", "bronze.Orders", "select id from crm.orders join erp.orders", 9, 31
    ),
    change_row(12, "put", "bronze.empty", None, 9, 32),
    change_row(13, "delete", "silver.SALES", None, 10, 32),
    change_row(14, "put", "gold.loop", "", 10, 33),
    change_row(15, "put", "gold.LOOP", "from gold.loop join gold.new", 10, 33),
]

SCHEMA_CHANGES = [
    (
        1,
        "BRONZE",
        "orders",
        "put",
        schema(("id", "double"), "email", ("ship", struct("city"))),
        timestamp_at(5),
        timestamp_at(5),
    ),
    (
        2,
        "silver",
        "sales",
        "delete",
        schema("ignored"),
        timestamp_at(5),
        timestamp_at(6),
    ),
    (
        3,
        "silver",
        "ring_a",
        "put",
        '{"type": "struct", "fields": [',
        timestamp_at(6),
        timestamp_at(6),
    ),
    (4, "staging", "t", "put", schema("y"), timestamp_at(6), timestamp_at(7)),
    (5, "gold", "New", "put", schema("a", "A"), timestamp_at(6), timestamp_at(7)),
    (6, "silver", "sales", "put", schema("late"), timestamp_at(4), timestamp_at(30)),
    (5, "gold", "New", "put", schema("a", "A"), timestamp_at(6), timestamp_at(7)),
    (7, "silver", "ring_b", "delete", None, timestamp_at(8), timestamp_at(31)),
    (8, "silver", "ring_b", "put", schema("EMAIL"), timestamp_at(8), timestamp_at(31)),
    (9, "gold", "report", "put", schema(), timestamp_at(9), timestamp_at(32)),
    (10, "gold", "kpi", "put", None, timestamp_at(9), timestamp_at(32)),
]

STATEMENTS = [
    (
        1,
        "ann",
        "select * from silver.sales join SILVER.SALES join dual",
        "succeeded",
        timestamp_at(2.5),
        timestamp_at(2.5),
    ),
    (
        2,
        "Ann",
        "select * from silver.sales",
        "succeeded",
        timestamp_at(3),
        timestamp_at(3),
    ),
    (
        3,
        None,
        "select * from silver.sales join gold.unknown",
        "succeeded",
        timestamp_at(1),
        timestamp_at(3),
    ),
    (
        4,
        "bob",
        "select * from gold.report",
        "failed",
        timestamp_at(2.75),
        timestamp_at(3),
    ),
    (
        5,
        "etl",
        "insert into gold.report select * from gold.kpi join silver.ring_a",
        "succeeded",
        timestamp_at(4),
        timestamp_at(4),
    ),
    (
        1,
        "ann",
        "select * from silver.sales join SILVER.SALES join dual",
        "succeeded",
        timestamp_at(2.5),
        timestamp_at(2.5),
    ),
    (
        6,
        "etl",
        'create table "sandbox".t as select * from gold.report',
        "succeeded",
        timestamp_at(25),
        timestamp_at(25),
    ),
    (
        7,
        "etl",
        "insert into gold.report select * from gold.kpi",
        "succeeded",
        timestamp_at(2),
        timestamp_at(26),
    ),
    (8, "", None, "succeeded", timestamp_at(26), timestamp_at(26)),
    (
        9,
        "ann",
        "select * from silver.sales",
        "cancelled",
        timestamp_at(2.999),
        timestamp_at(27),
    ),
]

RUNS = [
    (1, "Silver.Sales", timestamp_at(1), timestamp_at(3), "succeeded"),
    (2, "silver.sales", timestamp_at(2.25), timestamp_at(2.6), "failed"),
    (3, "bronze.orders", timestamp_at(0), timestamp_at(0.0005), "failed"),
    (4, "bronze.calendar", timestamp_at(5), timestamp_at(6.0001), "succeeded"),
    (1, "Silver.Sales", timestamp_at(1), timestamp_at(3), "succeeded"),
    (5, "gold.kpi", timestamp_at(1), timestamp_at(4), "succeeded"),
    (6, "gold.kpi", timestamp_at(4), timestamp_at(4), "failed"),
    (7, "silver.ring_a", timestamp_at(3), None, "failed"),
    (8, "silver.ring_b", timestamp_at(3), timestamp_at(2), "succeeded"),
    (9, "silver.ring_b", timestamp_at(3), timestamp_at(3.5), "failed"),
    (10, "gold.report", timestamp_at(0), None, "running"),
    (11, "gold.report", timestamp_at(23), timestamp_at(24.5), "succeeded"),
    (12, "gold.nowhere", timestamp_at(25), timestamp_at(26), "failed"),
    (13, "bronze.cust", timestamp_at(6), timestamp_at(6.0001), "succeeded"),
    (14, "silver.ring_a", timestamp_at(-1), datetime(9999, 12, 31), "running"),
]

MANUAL_RUNS = [
    (101, "SILVER.sales", timestamp_at(6.0001), timestamp_at(7), "succeeded"),
    (101, "SILVER.sales", timestamp_at(6.0001), timestamp_at(7), "succeeded"),
    (102, "silver.sales", timestamp_at(6.5), timestamp_at(7), "succeeded"),
    (103, "silver.ring_a", timestamp_at(8), timestamp_at(8), "succeeded"),
    (104, "silver.ring_b", timestamp_at(8), timestamp_at(8), "succeeded"),
    (105, "gold.report", timestamp_at(9), None, "succeeded"),
]

VERDICTS = [
    (1, "Bronze.Orders", "EMAIL", False, timestamp_at(1)),
    (2, "bronze.orders", "email", True, timestamp_at(1)),
    (3, "bronze.orders", "email", None, timestamp_at(2)),
    (4, "silver.sales", "email", False, timestamp_at(2)),
    (5, "bronze.orders", "ship.city", True, timestamp_at(2)),
    (5, "bronze.orders", "ship.city", True, timestamp_at(2)),
    (6, "gold.report", "missing", True, timestamp_at(3)),
]

OBJECTS = {
    "ddl/Bronze/plain.sql": b"select 1 from erp.orders\r\n",
    "ddl/Bronze/_draft.sql": b"from erp.draft",
    "ddl/Bronze/.hidden.sql": b"from erp.hidden",
    "ddl/Bronze/empty.sql": b"",
    "ddl/Bronze/v=2/nested.sql": b"from erp.nested",
    "ddl/Bronze/folder.sql/inner.sql": b"from erp.inner",
    "ddl/Silver/my table+1%20.sql_old.sql": b"\xef\xbb\xbfselect 1 from bronze.orders",
    "ddl/Silver/[é]*.sql": b"-- caf\xe9\nfrom bronze.orders",
    "ddl/Gold/Upper.SQL": b"from silver.x",
    "ddl/Gold/wide.sql": "from silver.x".encode("utf-16"),
    "ddl/a/b/c/d/deep.gz": b"\x00\xff not compressed",
    "ddl_backup/x.sql": b"from gold.x",
    "ddl.txt": b"a file beside the folder",
    "DDL/x.sql": b"",
    "scratch/ddl/x.sql": b"from gold.y",
}

TABLES = {
    "scripts": SCRIPTS,
    "store_objects": [
        (name, content, timestamp_at(i))
        for i, (name, content) in enumerate(OBJECTS.items())
    ],
    "table_schemas": LISTING,
    "script_changes": SCRIPT_CHANGES,
    "schema_changes": SCHEMA_CHANGES,
    "statement_log": STATEMENTS,
    "load_runs": RUNS,
    "manual_runs": MANUAL_RUNS,
    "column_reviews": VERDICTS,
    "source_systems": [
        ("erp", "erp", False),
        ("crm", None, True),
        ("unused", "hr", False),
    ],
}
