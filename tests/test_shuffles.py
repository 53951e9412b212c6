"""Test that reports keep shuffle volume near the minimum and preserve edge-case rows across shuffles."""

import random

import pytest

from lakedeps.operators.inventory import table_columns
from lakedeps.queries.changes import lineage_history
from lakedeps.queries.sql import render_sql
from lakedeps.reports import changes
from lakedeps.session import session_settings
from tests.comparison import assert_matches_sql, collect_sorted
from tests.odd_lake import (
    timestamp_at,
    change_row,
    make_df,
    schema,
    script_row,
    struct,
    write_snapshot,
)

EDGE_SCHEMA = "source STRING, target STRING"
COLUMN_NAMES = [f"c{index}" for index in range(300)]

# Synthetic names that could be split, merged or dropped when a list is serialized to a string.
EDGE_CASE_NAMES = [
    "",
    " ",
    "%",
    ".a",
    "a b",
    "a%20b",
    "a%2520b",
    "a,b",
    "a\nb",
    "null",
    "größe_\U0001f600",
]


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_shuffle_metrics(metric_name: str, *executed_dfs) -> list[int]:
    """Return the named metric for each shuffle exchange in the DataFrames' executed plans."""

    def iter_exchanges(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            yield from iter_exchanges(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from iter_exchanges(node.plan())
        elif name == "Exchange":
            yield node
        for index in range(node.children().size()):
            yield from iter_exchanges(node.children().apply(index))

    plans = (df._jdf.queryExecution().executedPlan() for df in executed_dfs)
    return [
        exchange.metrics().apply(metric_name).value()
        for plan in plans
        for exchange in iter_exchanges(plan)
    ]


def test_history_shuffles_each_version_and_edge_delta_once(spark, checkpointed):
    scripts = [
        script_row(f"gold.t{index}", f"from silver.t{index}") for index in range(2_000)
    ]
    deletes = [
        change_row(index, "delete", f"gold.t{index}", None, 1, 1)
        for index in range(1_000)
    ]
    history_df = changes.lineage_history(
        make_df(spark, "scripts", scripts), make_df(spark, "script_changes", deletes)
    )
    expected = [
        (f"silver.t{n}", f"gold.t{n}", 1, None, timestamp_at(1) if n < 1_000 else None)
        for n in range(2_000)
    ]
    assert collect_sorted(history_df) == sorted(expected)
    num_versions = num_deltas = len(scripts) + len(deletes)
    assert (
        0
        < sum(get_shuffle_metrics("shuffleRecordsWritten", history_df, *checkpointed))
        < 1.5 * (num_versions + num_deltas)
    )


def test_history_handles_hot_keys_tied_timestamps_null_sql_and_duplicates(
    spark, tmp_path
):
    rng = random.Random(3)
    base_tables = [f"bronze.t{index}" for index in range(150)]
    scripts = [
        script_row(table, f"from erp.all join erp.t{index // 2}")
        for index, table in enumerate(base_tables)
    ]
    change_feed = [
        change_row(index, "put", table, "from erp.t0", 1, 1)
        for index, table in enumerate(base_tables)
    ]
    for index in range(len(change_feed), 1_200):
        table = rng.choice(["bronze.robot", rng.choice(base_tables), "gold.new"])
        join_sql = f"from erp.t{rng.randrange(75)} join silver.a"
        sql = rng.choice([None, "", "from erp.all", "from erp.flicker", join_sql])
        hour = rng.randrange(2, 8 if table in base_tables else 200)
        change_feed.append(
            change_row(
                index, rng.choice(["put", "put", "delete"]), table, sql, hour, 200
            )
        )
    snapshot_path = write_snapshot(
        tmp_path,
        {
            "scripts": scripts + scripts[:5],
            "script_changes": change_feed + change_feed[::7],
        },
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        history_df = lineage_history(spark, snapshot_path)
    assert_matches_sql(history_df, snapshot_path, render_sql("lineage_history"))


def test_history_is_empty_for_empty_input(spark):
    assert (
        collect_sorted(
            changes.lineage_history(
                make_df(spark, "scripts", []), make_df(spark, "script_changes", [])
            )
        )
        == []
    )
