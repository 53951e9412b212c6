"""Reports that correlate failed or premature loads with preceding and subsequent events.

A heavily used table has many runs, reads and readers. Each report therefore uses an as-of join, which
finds the relevant event without a many-to-many join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions.names import qualified, script_table
from lakedeps.functions.times import epoch_micros
from lakedeps.operators import activity
from lakedeps.operators.frames import union_all
from lakedeps.operators.lineage import table_inputs
from lakedeps.operators.ordered import OrderedGroups, join_as_of
from lakedeps.operators.skew import join_skewed, tiled_join
from lakedeps.scratch import materialize, materialize_with_metric

_HAS_TERMINAL_STATUS = "status IN ('succeeded', 'failed')"

# Time buckets span 2 ** scale microseconds: about one second times a power of eight.
_FINEST_SCALE, _SCALE_STEP = 20, 3


def loads_before_inputs(edges: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per run and direct ``input`` that was still loading when the run started.

    If several input runs were in progress, the one that ended last is reported. Input runs with no end are ignored.
    """
    loads = materialize(_distinct_runs(runs))
    candidates = _overlap_candidates(materialize(table_inputs(edges)), loads)
    input_starts = loads.filter("ended_at > started_at").selectExpr(
        "full_name AS input",
        "started_at AS moment",
        "struct(ended_at, run_id) AS event",
    )
    overlaps = join_as_of(candidates, input_starts, ["input"]).filter(
        "event.ended_at > moment"
    )
    return overlaps.selectExpr(
        "run_id",
        "full_name",
        "moment AS started_at",
        "input",
        "event.run_id AS input_run_id",
        "event.ended_at AS input_ended_at",
    )


def reads_after_failed_load(statements: DataFrame, runs: DataFrame) -> DataFrame:
    """Return read statistics for failed runs whose table was read before another run succeeded or failed."""
    terminal_runs = _distinct_runs(runs).filter(
        f"{_HAS_TERMINAL_STATUS} AND ended_at IS NOT NULL"
    )
    run_ends = terminal_runs.selectExpr(
        "full_name", "ended_at AS moment", "struct(ended_at, run_id, status) AS event"
    )
    reads = activity.table_reads(statements).withColumnsRenamed(
        {"ref": "full_name", "started_at": "moment"}
    )
    return (
        join_as_of(reads, run_ends, ["full_name"])
        .filter("event.status = 'failed'")
        .groupBy(
            "event.run_id", "full_name", F.col("event.ended_at").alias("failed_at")
        )
        .agg(
            F.count("statement_id").alias("reads"),
            F.count_distinct("user_name").alias("users"),
            F.max("moment").alias("last_read_at"),
        )
    )


def failure_suspects(
    edges: DataFrame,
    runs: DataFrame,
    script_changes: DataFrame,
    schema_changes: DataFrame,
) -> DataFrame:
    """For each failed run that directly follows a successful one, return the changes between their start times.

    A ``changed_table`` is the failed table or a direct input. Its latest script change and latest schema
    change each get a row, distinguished by ``changed_part``.
    """
    failures = materialize(_first_failures(runs))
    inputs = join_skewed(failures, table_inputs(edges), "full_name")
    tables = failures.withColumn("input", F.col("full_name")).union(inputs)
    candidates = tables.withColumn("part", F.explode(F.lit(["script", "schema"])))
    changes = union_all(
        script_changes.withColumns({"input": script_table(), "part": F.lit("script")}),
        schema_changes.withColumns(
            {"input": qualified("db_name", "table_name"), "part": F.lit("schema")}
        ),
    ).selectExpr(
        "input",
        "part",
        "changed_at AS moment",
        "struct(changed_at, change_id, op) AS event",
    )
    recent_changes = join_as_of(candidates, changes, ["input", "part"]).filter(
        "event.changed_at > last_success_at"
    )
    return recent_changes.selectExpr(
        "run_id",
        "full_name",
        "moment AS started_at",
        "last_success_at",
        "input AS changed_table",
        "part AS changed_part",
        "event.change_id",
        "event.op",
        "event.changed_at",
    )


def _overlap_candidates(inputs: DataFrame, loads: DataFrame) -> DataFrame:
    """Pair each run's start time (``moment``) with each ``input`` that was loading in the same time bucket.

    Each run is assigned to the one or two buckets (``slot``) it overlaps, at the smallest bucket size that covers its
    duration. Each edge is expanded over the buckets of whichever endpoint has fewer, which avoids a cross product
    of a table's runs and inputs.
    """
    start = epoch_micros("started_at")
    end = epoch_micros("ended_at")
    scale_steps = F.greatest(
        F.ceil((F.log2(end - start) - _FINEST_SCALE) / _SCALE_STEP), F.lit(0)
    )
    scale = (_FINEST_SCALE + _SCALE_STEP * scale_steps).cast("int")
    intervals = loads.filter("ended_at > started_at").withColumn("scale", scale)
    first, last = (
        F.call_function("shiftright", micros, F.col("scale")) for micros in (start, end)
    )
    active = intervals.select(
        F.col("full_name").alias("input"),
        "scale",
        F.explode(F.sequence(first, last)).alias("slot"),
    )
    active, scales = materialize_with_metric(active.distinct(), F.collect_set("scale"))
    run_starts = loads.withColumn(
        "scale", F.explode(F.lit(list(scales)).cast("array<int>"))
    ).select(
        "run_id",
        "full_name",
        F.col("started_at").alias("moment"),
        "scale",
        first.alias("slot"),
    )
    buckets = {
        "full_name": materialize(
            run_starts.select("full_name", "scale", "slot").distinct()
        ),
        "input": active,
    }
    for key, bucket_df in buckets.items():
        inputs = join_skewed(
            inputs,
            bucket_df.groupBy(key).agg(F.count("slot").alias(f"{key}_slots")),
            key,
        )
    inputs = materialize(inputs)

    def match_buckets(edges: DataFrame, small_side: str, large_side: str) -> DataFrame:
        return join_skewed(
            join_skewed(edges, buckets[small_side], small_side),
            buckets[large_side],
            [large_side, "scale", "slot"],
            "left_semi",
        )

    matches = union_all(
        match_buckets(
            inputs.filter("input_slots <= full_name_slots"), "input", "full_name"
        ),
        match_buckets(
            inputs.filter("input_slots > full_name_slots"), "full_name", "input"
        ),
    )
    join_key = F.struct("full_name", "scale", "slot").alias("place")
    candidates = tiled_join(
        run_starts.select(join_key, "run_id", "moment"),
        materialize(matches.select(join_key, "input")),
        "place",
    )
    return materialize(
        candidates.select("run_id", "place.full_name", "moment", "input").distinct()
    )


def _first_failures(runs: DataFrame) -> DataFrame:
    terminal_runs = (
        _distinct_runs(runs)
        .filter(_HAS_TERMINAL_STATUS)
        .withColumn("run", F.struct("status", "started_at"))
    )
    per_table = OrderedGroups(["full_name"], ["started_at", "run_id"])
    with_previous = per_table.previous(
        per_table.slice(terminal_runs), "run", into="before"
    )
    return with_previous.filter(
        "status = 'failed' AND before.status = 'succeeded'"
    ).selectExpr(
        "run_id",
        "full_name",
        "started_at AS moment",
        "before.started_at AS last_success_at",
    )


def _distinct_runs(runs: DataFrame) -> DataFrame:
    return activity.normalize_run_names(runs).distinct()
