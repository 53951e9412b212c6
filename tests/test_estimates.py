"""Test sketch estimates against exact results and evaluate models on held-out data."""

import math
import statistics
import zlib

import pytest
from pyspark.sql import functions as F

from lakedeps.graph.reach import estimate_reach
from lakedeps.learning import load_seconds, sensitive_columns
from lakedeps.queries import estimates as queries
from lakedeps.queries.graph import subject_areas
from lakedeps.queries.sql import expand_ctes
from lakedeps.reports import estimates
from lakedeps.sources.snapshot import read_table
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted,
    run_sql,
)
from tests.odd_lake import timestamp_at, make_df

HOLDOUT_FILTER = "crc32(binary(lower(full_name))) % 5 = 0"


def run_exact_query(snapshot: str, sql: str) -> list[tuple]:
    return sorted(run_sql(snapshot, expand_ctes(sql))[1])


def metrics(df) -> dict:
    return df.schema[0].metadata


def assert_close_in_last_column(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.1, abs=0
    )


@pytest.fixture(params=["odd_snapshot", "snapshot"])
def any_snapshot(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_table_readers_is_close_to_exact_counts(spark, any_snapshot):
    reads_sql = """SELECT ref, unnest(['all', date_trunc('week', started_at)::DATE::VARCHAR]) AS period, user_name
        FROM table_reads"""
    expected = run_exact_query(
        any_snapshot,
        f"SELECT ref, period, count(*), count(DISTINCT user_name) FROM ({reads_sql}) GROUP BY ALL",
    )
    assert_close_in_last_column(
        collect_sorted(queries.approx_table_readers(spark, any_snapshot)), expected
    )


def test_merges_large_weekly_sketches_with_overlapping_readers(spark):
    rows = [
        (
            n,
            f"user{n % 30_000}",
            "from gold.a",
            "succeeded",
            timestamp_at(168 * (n // 20_000)),
            timestamp_at(0),
        )
        for n in range(60_000)
    ]
    sketches = estimates.weekly_reader_sketches(make_df(spark, "statement_log", rows))
    merged = estimates.merge_reader_sketches(
        sketches.filter("week <= DATE '2026-03-30'")
    )
    assert_close_in_last_column(collect_sorted(merged), [("gold.a", 40_000, 30_000)])


def test_approx_downstream_reach_is_close_to_exact_counts(spark, any_snapshot):
    expected_sql = """SELECT node, count(*) FILTER (hops = 1), count(hops)
        FROM nodes LEFT JOIN lineage_closure ON upstream = node GROUP BY node"""
    actual = queries.approx_downstream_reach(spark, any_snapshot)
    assert_close_in_last_column(
        collect_sorted(actual), run_exact_query(any_snapshot, expected_sql)
    )


def test_reach_deduplicates_shared_descendants_beyond_sketch_capacity(spark):
    edges = [("top", "a"), ("top", "b"), ("b", "top")]
    edges += [("a", f"t{n}") for n in range(20_000)] + [
        ("b", f"t{n}") for n in range(10_000, 30_000)
    ]
    actual = estimate_reach(
        make_df(spark, "source STRING, target STRING", edges)
    ).filter("reach > 0")
    assert_close_in_last_column(
        collect_sorted(actual),
        [("a", 20_000, 20_000), ("b", 20_001, 30_002), ("top", 2, 30_002)],
    )


def test_reach_through_hub_with_high_fan_in_and_fan_out(spark):
    edges_expr = "stack(3, 'in' || id, 'hub', 'hub', 'out' || id, 'in' || id, 'own' || id) AS (source, target)"
    input_reach = estimate_reach(spark.range(20_000).selectExpr(edges_expr)).filter(
        "startswith(node, 'in')"
    )
    assert tuple(
        input_reach.selectExpr("count(*)", "min(reach)", "max(reach)").first()
    ) == pytest.approx([20_000] * 3, 0.1)


def test_hot_references_when_cardinality_exceeds_sketch_capacity(spark):
    names = (
        ["hot"] * 30_000
        + ["warm"] * 200
        + ["cool"] * 99
        + [f"t{n}" for n in range(69_701)]
    )
    rows = [
        (n, None, f"from {name}", "failed", timestamp_at(0), timestamp_at(0))
        for n, name in enumerate(names)
    ]
    actual = collect_sorted(
        estimates.approx_hot_references(
            make_df(spark, "statement_log", rows + rows[30_200:30_299] * 3)
        )
    )
    assert actual == [
        ("hot", pytest.approx(30_000, abs=100), 100_000),
        ("warm", pytest.approx(200, abs=100), 100_000),
    ]
    assert estimates.approx_hot_references(
        make_df(spark, "statement_log", [])
    ).isEmpty()


def test_script_profile_percentiles_are_within_rank_error(spark, any_snapshot):
    sizes = run_exact_query(
        any_snapshot,
        "SELECT layer, len(tokens), len(refs) FROM scanned_scripts WHERE query IS NOT NULL",
    )
    actual = collect_sorted(queries.approx_script_profile(spark, any_snapshot))
    assert len(actual) == 4 * 2 * 3
    for layer, measure, percentile, script_count, estimate in actual:
        values = [
            row[1 if measure == "tokens" else 2]
            for row in sizes
            if layer in ("all", row[0])
        ]
        assert script_count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.005) * script_count
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.005) * script_count
        )


def test_predicts_sensitive_columns_without_holdout_leakage(spark, snapshot):
    predictions = queries.predict_sensitive_columns(spark, snapshot)
    labels_sql = """SELECT full_name, column_name, verdict
        FROM typed_columns LEFT JOIN column_verdicts USING (full_name, column_name)"""
    assert_matches_sql(
        predictions.select("full_name", "column_name", "verdict"),
        snapshot,
        expand_ctes(labels_sql),
    )
    rows = predictions.collect()
    assert all(
        row.held_out == (zlib.crc32(row.full_name.encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    holdout = [row for row in rows if row.held_out and row.verdict is not None]
    f1 = (
        2
        * sum(row.flagged and row.verdict for row in holdout)
        / sum(row.flagged + row.verdict for row in holdout)
    )
    assert f1 >= 0.75 and metrics(predictions)["f1"] == pytest.approx(f1)

    reviews = read_table(spark, snapshot, "column_reviews")
    flipped_reviews = reviews.withColumn(
        "is_sensitive", F.expr(f"is_sensitive != ({HOLDOUT_FILTER})")
    )
    refit_predictions = sensitive_columns.predict_sensitive_columns(
        read_table(spark, snapshot, "table_schemas"), flipped_reviews
    ).rows
    assert collect_sorted(refit_predictions.drop("verdict", "score")) == collect_sorted(
        predictions.drop("verdict", "score")
    )


def test_predicts_script_layer_for_unseen_files(spark, snapshot):
    predictions = queries.predict_script_layer(spark, snapshot)
    rows = predictions.collect()
    assert all(
        (row.ref_count == 0)
        == (row.predicted_layer is None)
        == (row.confidence is None)
        for row in rows
    )
    correct = [
        row.folder_layer == row.predicted_layer
        for row in rows
        if row.folder_layer and row.predicted_layer
    ]
    assert statistics.mean(correct) >= 0.85 and metrics(predictions)[
        "accuracy"
    ] == pytest.approx(statistics.mean(correct))


def test_folder_layer_is_set_only_for_direct_children(spark, odd_snapshot):
    actual = {
        row.name: row[1:3]
        for row in queries.predict_script_layer(spark, odd_snapshot).collect()
    }
    assert "ddl/Gold/Upper.SQL" not in actual
    assert [
        actual[f"ddl/Bronze/{name}.sql"] for name in ("_draft", "empty", "v=2/nested")
    ] == [
        ("bronze", 1),
        ("bronze", 0),
        (None, 1),
    ]


def test_load_time_model_beats_constant_baseline_without_holdout_leakage(
    spark, snapshot
):
    predictions = queries.predict_load_seconds(spark, snapshot)
    means_sql = """SELECT full_name, avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS mean_seconds FROM script_tables
        LEFT JOIN named_runs ON node = full_name AND status = 'succeeded' AND ended_at >= started_at GROUP BY ALL"""
    assert_matches_sql(
        predictions.select("full_name", "mean_seconds"),
        snapshot,
        expand_ctes(means_sql),
    )
    holdout = [
        row
        for row in predictions.collect()
        if row.held_out and row.mean_seconds is not None
    ]
    model_mae = statistics.mean(
        abs(math.log1p(row.predicted_seconds) - math.log1p(row.mean_seconds))
        for row in holdout
    )
    log_labels = [math.log1p(row.mean_seconds) for row in holdout]
    baseline_mae = statistics.mean(
        abs(label - statistics.median(log_labels)) for label in log_labels
    )
    assert model_mae <= baseline_mae / 2
    assert metrics(predictions) == pytest.approx(
        {"error": model_mae, "constant_error": baseline_mae}
    )

    scripts, listing, runs = (
        read_table(spark, snapshot, name)
        for name in ("scripts", "table_schemas", "load_runs")
    )
    refit_predictions = load_seconds.predict_load_seconds(
        scripts, listing, runs.filter(f"NOT {HOLDOUT_FILTER}")
    ).rows
    assert_same_rows(
        collect_sorted(refit_predictions.drop("mean_seconds")),
        collect_sorted(predictions.drop("mean_seconds")),
    )


def test_models_return_defaults_without_training_data(spark, odd_snapshot):
    scripts, listing = (
        read_table(spark, odd_snapshot, name) for name in ("scripts", "table_schemas")
    )
    load_times = load_seconds.predict_load_seconds(
        scripts, listing, make_df(spark, "load_runs", [])
    )
    assert (
        collect_sorted(load_times.rows.select("predicted_seconds").distinct())
        == [(0.0,)]
        and load_times.metrics["error"] is None
    )
    scores = sensitive_columns.predict_sensitive_columns(
        listing, make_df(spark, "column_reviews", [])
    )
    assert (
        collect_sorted(scores.rows.select("score").distinct()) == [(0.5,)]
        and scores.metrics["f1"] is None
    )


def test_subject_area_modularity_matches_reported_metric(spark, snapshot):
    areas = subject_areas(spark, snapshot)
    tables = {row.full_name: row for row in areas.collect()}
    edges = {
        frozenset(edge)
        for edge in run_exact_query(
            snapshot, "SELECT * FROM edges WHERE source <> target"
        )
    }
    edges = [edge for edge in edges if edge <= tables.keys()]
    assert sorted(zip(tables)) == run_exact_query(
        snapshot, "SELECT full_name FROM script_tables"
    )
    assert all(
        row.links == sum(name in edge for edge in edges) for name, row in tables.items()
    )

    modularity = sum(
        len({tables[name].area for name in edge}) == 1 for edge in edges
    ) / len(edges)
    for area in {row.area for row in tables.values()}:
        members = [row for row in tables.values() if row.area == area]
        assert area == min(row.full_name for row in members) and {
            row.area_size for row in members
        } == {len(members)}
        modularity -= (sum(row.links for row in members) / 2 / len(edges)) ** 2
    assert modularity >= 0.7 and metrics(areas)["modularity"] == pytest.approx(
        modularity
    )
