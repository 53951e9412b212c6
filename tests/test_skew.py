"""Test that skew handling distributes hot keys across tasks without changing results."""

import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from lakedeps.operators.ordered import OrderedGroups, join_as_of, scan_groups
from lakedeps.operators.skew import join_skewed, tiled_join, tiled_self_join
from lakedeps.reports.grouping import tables_read_together
from lakedeps.session import session_settings
from tests.comparison import collect_sorted
from tests.odd_lake import make_df, script_row

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, how):
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    with session_settings(spark, SKEW_JOIN_CONF):
        joined_df = join_skewed(facts_df, facts_df.groupBy("key").count(), "key", how)
        hot_key_df = (
            joined_df.groupBy("key")
            .agg(F.count("key"), F.max(F.struct("*")))
            .orderBy("key")
            .limit(1)
        )
        assert hot_key_df.collect()[0][:2] == (0, 30_000)
    assert "skew=true" in hot_key_df._jdf.queryExecution().executedPlan().toString()


def test_tiled_self_join_returns_each_pair_once(spark):
    groups = {"large": range(40), "pair": range(2), "single": range(1)}
    members_df = make_df(
        spark,
        "key STRING, item BIGINT",
        [(key, item) for key in groups for item in groups[key]],
    )
    expected = [(key, *pair) for key in groups for pair in combinations(groups[key], 2)]
    assert (
        collect_sorted(tiled_self_join(members_df, "key", "item", tile_side=7))
        == expected
    )


def test_tiled_join_matches_inner_join(spark):
    left_df = spark.range(60).selectExpr(
        "IF(id < 50, 0, nullif(id, 55)) AS key", "id DIV 2 AS one"
    )
    right_df = spark.range(30, 70).selectExpr(
        "IF(id < 50, 0, nullif(id, 55)) AS key", "id AS other"
    )
    assert collect_sorted(
        tiled_join(left_df, right_df, "key", tile_side=7)
    ) == collect_sorted(left_df.join(right_df, "key"))


def test_lag_and_running_total_span_hot_key_partitions(spark):
    rng = random.Random(4)
    group_sizes = {"a": 3, "hot": 500, "z": 1}
    values = {
        key: [rng.randrange(-5, 6) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    rows = [
        (key, position or None, value)
        for key in values
        for position, value in enumerate(values[key])
    ]
    groups = OrderedGroups(["key"], ["place"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partitioned_df = groups.slice(
            make_df(spark, "key STRING, place BIGINT, value BIGINT", rows)
        )
    assert partitioned_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 130

    result_df = groups.running_total(
        groups.previous(partitioned_df, "value", into="before"), "value", into="total"
    )
    expected = [
        (key, position or None, values[key][position - 1] if position else None, total)
        for key in values
        for position, total in enumerate(accumulate(values[key]))
    ]
    assert (
        collect_sorted(result_df.select("key", "place", "before", "total")) == expected
    )


def test_scan_groups_splits_only_hot_keys(spark):
    def add_lag_and_lead(groups: OrderedGroups, df):
        lagged_df = groups.previous(groups.slice(df), "place", into="before")
        return groups.following(lagged_df, "place", into="after").withColumn(
            "part", F.col("_slice")
        )

    positions = {
        None: range(2),
        -1: range(1_000),
        **{key: range(3) for key in range(500)},
    }
    input_df = make_df(
        spark,
        "key BIGINT, place BIGINT",
        [(key, position) for key in positions for position in positions[key]],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = scan_groups(
            input_df, ["key"], ["place"], add_lag_and_lead
        ).checkpoint()
    assert result_df.groupBy("key", "part").count().agg(F.max("count")).first()[0] < 250
    assert collect_sorted(result_df.drop("part")) == [
        (
            key,
            position,
            position - 1 if position else None,
            position + 1 if position + 1 in positions[key] else None,
        )
        for key in positions
        for position in positions[key]
    ]


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(8)
    keys = ["hot"] * 20 + ["a", "z"]
    events = [
        (rng.choice(keys), rng.randrange(5, 60), rng.randrange(1_000))
        for _ in range(40)
    ]
    probes = [
        (rng.choice([*keys, "no events"]), rng.randrange(70), probe_id)
        for probe_id in range(600)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = join_as_of(
            make_df(spark, "key STRING, moment BIGINT, probe BIGINT", probes),
            make_df(spark, "key STRING, moment BIGINT, event BIGINT", events * 2),
            ["key"],
        )
    prior_events = {
        probe: [row[2] for row in events if row[0] == probe[0] and row[1] <= probe[1]]
        for probe in probes
    }
    assert collect_sorted(joined_df) == sorted(
        (*probe, max(matches)) for probe, matches in prior_events.items() if matches
    )


def test_tables_read_together_avoids_pair_explosion_for_script_with_50k_inputs(spark):
    join_all_sql = " ".join(f"join bronze.t{index}" for index in range(50_000))
    pair_scripts = [
        script_row(f"silver.p{n}", f"from bronze.t{n} join bronze.t{n + 1}")
        for n in range(0, 50_000, 2)
    ]
    result_df = tables_read_together(
        make_df(
            spark,
            "scripts",
            [script_row("gold.everything", join_all_sql), *pair_scripts],
        )
    )
    assert collect_sorted(result_df.groupBy("shared_readers", "jaccard").count()) == [
        (2, 1.0, 25_000)
    ]
