"""Test that graph traversals avoid sorting edges on each iteration and replace names with hashes where possible."""

import pytest
from pyspark.sql import functions as F

from lakedeps.graph import paths
from lakedeps.session import prefer_hash_joins, clone_session
from tests.comparison import collect_sorted
from tests.odd_lake import make_df

HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
EDGES_SCHEMA = "source STRING, target STRING"


@pytest.fixture
def untuned(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    session.conf.unset(HASH_JOIN_THRESHOLD_KEY)
    return session


def test_distances_uses_hash_join_instead_of_sort_merge_join(untuned, checkpointed):
    edges_df = make_df(untuned, EDGES_SCHEMA, [("a", "b"), ("b", "c")])
    result_df = paths.distances(make_df(untuned, "node STRING", [("a",)]), edges_df)
    assert collect_sorted(result_df.select("node", "hops")) == [
        ("a", 0),
        ("b", 1),
        ("c", 2),
    ]
    executed_plan = (
        checkpointed[-1]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert "ShuffledHashJoin" in executed_plan and "SortMergeJoin" not in executed_plan
    assert untuned.conf.get(HASH_JOIN_THRESHOLD_KEY, None) is None


def test_prefer_hash_joins_preserves_configured_threshold(untuned):
    untuned.conf.set(HASH_JOIN_THRESHOLD_KEY, "0")
    with prefer_hash_joins(untuned):
        assert untuned.conf.get(HASH_JOIN_THRESHOLD_KEY) == "0"


def test_upstream_edge_search_has_no_strings_in_intermediate_checkpoints(
    spark, checkpointed
):
    edges_df = make_df(
        spark, EDGES_SCHEMA, [tuple(edge) for edge in "ab bc cb cd bx xy".split()]
    )
    upstream_edges_df = paths.edges_leading_to(edges_df, F.col("target") == "d")
    assert collect_sorted(upstream_edges_df) == [
        ("a", "b"),
        ("b", "c"),
        ("c", "b"),
        ("c", "d"),
    ]
    assert "string" not in {dtype for df in checkpointed[:-1] for _, dtype in df.dtypes}
