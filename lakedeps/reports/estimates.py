"""Approximate reports based on bounded-size sketches, for metrics that are too expensive to compute exactly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions import sql_text
from lakedeps.functions.times import week_start
from lakedeps.operators import activity

# HyperLogLog sketches use 2^12 buckets, for a standard error of 1.6%.
_HLL_LG_CONFIG_K = 12

# Number of tasks that partially aggregate frequent-item sketches before the final merge.
_MERGE_TASKS = 64

PERCENTS = (50, 90, 99)


def weekly_reader_sketches(statements: DataFrame) -> DataFrame:
    """Return the exact number of ``reads`` and a HyperLogLog ``sketch`` of users per ``ref`` and ``week``."""
    user_hash = F.when(F.col("user_name").isNotNull(), F.xxhash64("user_name"))
    return (
        activity.table_reads(statements)
        .groupBy("ref", week_start("started_at").alias("week"))
        .agg(
            F.count("ref").alias("reads"),
            F.hll_sketch_agg(user_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def merge_reader_sketches(sketches: DataFrame) -> DataFrame:
    """Merge weekly ``sketches`` into total ``reads`` and estimated distinct ``users`` per ``ref``."""
    return sketches.groupBy("ref").agg(
        F.sum("reads").alias("reads"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"),
    )


def approx_table_readers(sketches: DataFrame) -> DataFrame:
    """Return read counts and estimated distinct users per reference and ``period`` (a week or ``all``)."""
    weekly = sketches.selectExpr(
        "ref", "string(week) AS period", "reads", "hll_sketch_estimate(sketch) AS users"
    )
    return weekly.unionByName(
        merge_reader_sketches(sketches).withColumn("period", F.lit("all"))
    )


def approx_hot_references(statements: DataFrame, share: float = 0.002) -> DataFrame:
    """Return the most frequent references with their estimated ``mentions``.

    Includes every reference with at least ``share`` of the ``total``, and none below half that share.
    Each task keeps one frequent-items sketch, sized for an error below a quarter of ``share``.
    """
    statement_refs = statements.select(
        "statement_id", sql_text.references("query").alias("refs")
    ).distinct()
    merge_bucket = F.pmod(F.spark_partition_id(), _MERGE_TASKS)
    mentions = statement_refs.select(
        F.explode_outer("refs").alias("ref"), merge_bucket.alias("part")
    )
    max_items_tracked = math.ceil(16 / share)
    k = math.ceil(2 / share)
    partial_sketches = (
        mentions.filter("ref IS NOT NULL")
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(ref, {max_items_tracked}) AS sketch"),
            F.count("ref").alias("mentions"),
        )
    )
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("mentions").alias("total"),
    )
    top_refs = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {k})) AS (ref, mentions)", "total"
    )
    return top_refs.filter(F.col("mentions") >= 0.75 * share * F.col("total"))


def approx_script_profile(scripts: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate percentiles of token and reference counts per script, by layer and for ``all`` layers.

    The relative rank error is 1/``accuracy``.
    """
    script_sizes = scripts.filter("query IS NOT NULL").select(
        "layer",
        F.size(sql_text.tokens("query")).cast("long").alias("token_count"),
        F.size(sql_text.references("query")).cast("long").alias("ref_count"),
    )
    fractions = [percent / 100 for percent in PERCENTS]
    layer_stats = script_sizes.rollup("layer").agg(
        F.count("ref_count").alias("scripts"),
        F.percentile_approx("token_count", fractions, accuracy).alias("tokens"),
        F.percentile_approx("ref_count", fractions, accuracy).alias("references"),
    )
    measures = layer_stats.fillna("all", ["layer"]).unpivot(
        ["layer", "scripts"], None, "measure", "estimates"
    )
    by_percent = F.explode(F.map_from_arrays(F.lit(list(PERCENTS)), "estimates")).alias(
        "percent", "estimate"
    )
    return measures.select("*", by_percent).select(
        "layer", "measure", "percent", "scripts", "estimate"
    )
