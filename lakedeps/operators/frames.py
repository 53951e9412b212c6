"""Generic DataFrame helpers, independent of scripts and lineage."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Catalyst inlines a projected expression into every filter that references it, but does not inline a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def lower_strings(df: DataFrame) -> DataFrame:
    """Lowercase every string column, leaving other columns unchanged."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: F.lower(_quoted_column(name)) for name in string_cols})


def non_empty_counts(df: DataFrame) -> list[Column]:
    """Return one aggregate per column, aliased to its name, that counts its non-null, non-empty values."""

    def is_non_empty(field: StructField) -> Column:
        column = _quoted_column(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            return F.octet_length(column) > 0
        if isinstance(field.dataType, (ArrayType, MapType)):
            return F.size(column) > 0
        return column.isNotNull()

    return [
        F.count(F.when(is_non_empty(field), 1)).alias(field.name) for field in df.schema
    ]


def drop_empty_columns(
    df: DataFrame, counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Drop the columns in which every value is null or empty.

    Pass the results of ``non_empty_counts`` as ``counts`` if they are already computed.
    """
    counts = counts or df.agg(*non_empty_counts(df)).first().asDict()
    return df.drop(*(name for name in df.columns if not counts[name]))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("last")).select(*keys, "last.*")


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``position``. Each task applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
