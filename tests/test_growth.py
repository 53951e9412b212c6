"""Test that checkpointed row counts grow linearly, not quadratically, on graphs with hubs."""

import pytest

from lakedeps.graph.shortcuts import find_transitive_edges
from lakedeps.reports.impact import failure_root_causes
from lakedeps.reports.incidents import loads_before_inputs
from lakedeps.scratch import materialize_with_stats
from tests.comparison import collect_sorted
from tests.odd_lake import timestamp_at, make_df

EDGES_SCHEMA = "source STRING, target STRING"


def fan_in_feeding_fan_out(spark, size: int) -> None:
    in_tree, out_tree = (
        [(f"{side}{n}", f"{side}{n // 2}") for n in range(2, size)]
        for side in ("in", "out")
    )
    edges = [
        *in_tree,
        ("in1", "out1"),
        *((parent, child) for child, parent in out_tree),
        ("in2", "out1"),
    ]
    assert collect_sorted(
        find_transitive_edges(
            materialize_with_stats(make_df(spark, EDGES_SCHEMA, edges))
        )
    ) == [("in2", "out1", "in1")]


def root_causes_when_all_fail(spark, edges):
    runs = [
        (run_id, node, timestamp_at(1), timestamp_at(2), "failed")
        for run_id, node in enumerate({*sum(edges, ())})
    ]
    return failure_root_causes(
        make_df(spark, EDGES_SCHEMA, edges), make_df(spark, "load_runs", runs)
    )


def outage_around_a_hub(spark, size: int) -> None:
    edges = [
        edge for n in range(size) for edge in ((f"in{n}", "hub"), ("hub", f"out{n}"))
    ]
    assert collect_sorted(
        root_causes_when_all_fail(spark, edges).groupBy("affected", "depth").count()
    ) == [(size + 1, 2, size)]


def outage_that_reaches_a_hub_through_a_tree(spark, size: int) -> None:
    edges = [
        *((f"in{n}", f"in{n // 2}") for n in range(2, 2 * size)),
        *(("in1", f"out{n}") for n in range(size)),
    ]
    impact_counts_df = (
        root_causes_when_all_fail(spark, edges).groupBy("affected", "depth").count()
    )
    tree_depth = size.bit_length() - 1
    assert collect_sorted(impact_counts_df) == [
        (tree_depth + size, tree_depth + 1, size)
    ]


def many_runs_of_a_table_with_many_inputs(spark, size: int) -> None:
    runs = [
        (n, "hub", timestamp_at(n + 0.05), timestamp_at(n + 0.5), "succeeded")
        for n in range(size)
    ]
    runs += [
        (size + n, f"in{n}", timestamp_at(n), timestamp_at(n + 0.1), "succeeded")
        for n in range(size)
    ]
    edges_df = make_df(spark, EDGES_SCHEMA, [(f"in{n}", "hub") for n in range(size)])
    early_loads_df = loads_before_inputs(edges_df, make_df(spark, "load_runs", runs))
    assert collect_sorted(early_loads_df.select("run_id", "input_run_id")) == [
        (n, size + n) for n in range(size)
    ]


def test_shared_traversals_count_each_table_in_cycle_once(spark):
    edges = [tuple(edge) for edge in "ra ab bc ca cd sa sd tc ux xy yx".split()]
    result_df = root_causes_when_all_fail(spark, edges).drop("run_date")
    assert collect_sorted(result_df) == [
        ("r", 4, 4),
        ("s", 4, 3),
        ("t", 4, 3),
        ("u", 2, 2),
    ]


@pytest.mark.parametrize(
    "job",
    [
        fan_in_feeding_fan_out,
        outage_around_a_hub,
        outage_that_reaches_a_hub_through_a_tree,
        many_runs_of_a_table_with_many_inputs,
    ],
)
def test_checkpointed_rows_grow_linearly(spark, monkeypatch, job):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    max_row_counts = []

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        max_row_counts[-1] = max(max_row_counts[-1], checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_count)
    for size in (128, 256):
        max_row_counts.append(0)
        job(spark, size)
    assert max_row_counts[1] <= 2.2 * max_row_counts[0]
