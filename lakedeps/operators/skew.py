"""Joins and self-joins that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.scratch import materialize

_TILE_SIDE = 512
_BUCKETS_PER_PARTITION = 8


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` and split it into rows with regular keys and rows with hot keys.

    No regular key has more than half the rows of an average shuffle partition. Keys are counted in a few hash
    buckets per partition, so only counts are shuffled, and any key sharing a hot key's bucket is treated as hot.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), num_partitions * _BUCKETS_PER_PARTITION)
    materialized = materialize(df)
    bucket_counts = dict(materialized.groupBy(bucket).count().collect())
    hot_threshold = sum(bucket_counts.values()) / num_partitions / 2
    is_hot = bucket.isin(
        [
            bucket_id
            for bucket_id, count in bucket_counts.items()
            if count > hot_threshold
        ]
    )
    return materialized.filter(~is_hot), materialized.filter(is_hot)


def join_skewed(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that hot keys are split across tasks, regardless of the surrounding plan.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime, and otherwise splits
    skewed partitions. However, it skips splitting if an aggregate on the same key reuses the join's
    shuffle, which is typical of a lookup. Adding the key's hash as a join key gives the join its own
    shuffles, and lets it sort integers rather than names with long common prefixes.

    Unless the join is inner, the skewed side must be on the left.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        f"xxhash64({', '.join(right_aliases)}) = xxhash64({', '.join(right_aliases.values())})"
    ]
    conditions += [f"{key} = {alias}" for key, alias in right_aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(" AND ".join(conditions)), how
    )
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*right_aliases.values())
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: str, tile_side: int = _TILE_SIDE
) -> DataFrame:
    """Run a salted inner equi-join for many-to-many keys, where the output is much larger than the input.

    AQE only sees input sizes. Each key's rows are hashed into blocks of about ``tile_side`` rows, and each
    pair of blocks gets its own join key, so no single task produces all the output for a hot key.
    """
    tagged_keys = left.selectExpr(on, "true AS is_left").union(
        right.selectExpr(on, "false")
    )
    grid = tagged_keys.groupBy(on).agg(
        F.expr(f"ceil(count_if(is_left) / {tile_side}) AS rows"),
        F.expr(f"ceil(count_if(NOT is_left) / {tile_side}) AS columns"),
    )
    return _join_tiles(left, right, on, grid.filter("rows > 0 AND columns > 0"))


def tiled_self_join(
    df: DataFrame, group_col: str, item_col: str, tile_side: int = _TILE_SIDE
) -> DataFrame:
    """Return ``group_col``, ``first`` and ``second`` for each pair of items in a group, with ``first < second``.

    This is a self-join variant of ``tiled_join``, intended for groups already filtered down to likely matches.
    """
    num_blocks = f"ceil(count / {tile_side})"
    grid = (
        df.groupBy(group_col)
        .count()
        .filter("count > 1")
        .selectExpr(group_col, f"{num_blocks} rows", f"{num_blocks} columns")
    )
    first, second = (
        df.selectExpr(group_col, f"{item_col} AS {name}")
        for name in ("first", "second")
    )
    return _join_tiles(first, second, group_col, grid).filter("first < second")


def _join_tiles(
    left: DataFrame, right: DataFrame, on: str, grid: DataFrame
) -> DataFrame:
    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        salt_sql = (
            f"pmod(xxhash64({', '.join(df.columns)}), {salt_axis}s) AS {salt_axis}"
        )
        return join_skewed(df, grid, on).selectExpr(
            *df.columns,
            salt_sql,
            f"explode(sequence(0, {replica_axis}s - 1)) AS {replica_axis}",
        )

    joined = (
        salt_and_replicate(left, "row", "column")
        .hint("merge")
        .join(salt_and_replicate(right, "column", "row"), [on, "row", "column"])
    )
    return joined.drop("row", "column")
