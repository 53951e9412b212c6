"""Ordered scans and as-of joins that stay parallel under key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakedeps.operators.frames import union_all
from lakedeps.operators.skew import split_hot_keys
from lakedeps.scratch import materialize

_SLICE_COLUMN = "_slice"


class OrderedGroups:
    """Window functions over groups of any size.

    Rows are range-partitioned by key and sort order into evenly sized slices, so a hot key spans many slices.
    Each window runs within a slice, and one partial aggregate per key and slice carries the result into later slices.
    """

    def __init__(self, keys: Sequence[str], order_by: Sequence[str]):
        self.keys, self.order = list(keys), list(order_by)
        self._within_slice = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
        self._so_far = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign each row to a slice and materialize the result so that the assignment is stable.

        Call this before the other methods. Rows that tie in the sort order must be interchangeable.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(
            partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
        )

    def previous(self, sliced: DataFrame, value_col: str, into: str) -> DataFrame:
        """Add the non-null ``value_col`` of the key's previous row (lag), or null on its first row."""
        last_value = F.max_by(value_col, F.struct(*self.order))
        with_carry = self._carry(sliced, last_value, F.last)
        return with_carry.withColumn(
            into, F.coalesce(F.lag(value_col).over(self._within_slice), "carried")
        ).drop("carried")

    def following(self, sliced: DataFrame, value_col: str, into: str) -> DataFrame:
        """Add the non-null ``value_col`` of the key's next row (lead), or null on its last row."""
        first_value = F.min_by(value_col, F.struct(*self.order))
        with_carry = self._carry(sliced, first_value, F.last, backwards=True)
        return with_carry.withColumn(
            into, F.coalesce(F.lead(value_col).over(self._within_slice), "carried")
        ).drop("carried")

    def running_total(self, sliced: DataFrame, value_col: str, into: str) -> DataFrame:
        """Add the cumulative sum of ``value_col`` per key, including the current row."""
        with_carry = self._carry(sliced, F.sum(value_col), F.sum)
        return with_carry.withColumn(
            into, F.sum(value_col).over(self._so_far) + F.zeroifnull("carried")
        ).drop("carried")

    def running_max(self, sliced: DataFrame, value_col: str, into: str) -> DataFrame:
        """Add the cumulative maximum of ``value_col`` per key, including the current row and ignoring nulls."""
        with_carry = self._carry(sliced, F.max(value_col), F.max)
        return with_carry.withColumn(
            into, F.greatest(F.max(value_col).over(self._so_far), "carried")
        ).drop("carried")

    def _carry(
        self,
        sliced: DataFrame,
        slice_agg: Column,
        combine: Callable[[str], Column],
        backwards: bool = False,
    ) -> DataFrame:
        slice_order = F.desc(_SLICE_COLUMN) if backwards else _SLICE_COLUMN
        prior_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(slice_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_aggs = sliced.groupBy(*self.keys, _SLICE_COLUMN).agg(
            slice_agg.alias("summary")
        )
        carry_values = partial_aggs.select(
            *self.keys,
            _SLICE_COLUMN,
            combine("summary").over(prior_slices).alias("carried")
        )
        return sliced.join(
            carry_values.filter("carried IS NOT NULL"),
            [*self.keys, _SLICE_COLUMN],
            "left",
        )


class _UnslicedGroups(OrderedGroups):
    """``OrderedGroups`` for groups that fit in one task. Each group is a single slice, so nothing is carried over."""

    def slice(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SLICE_COLUMN, F.lit(0))

    def _carry(
        self,
        sliced: DataFrame,
        slice_agg: Column,
        combine: Callable[[str], Column],
        backwards: bool = False,
    ) -> DataFrame:
        return sliced.withColumn("carried", F.lit(None))


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scan: Callable[[OrderedGroups, DataFrame], DataFrame],
) -> DataFrame:
    """Apply a ``scan`` that processes each key independently, incurring the slicing overhead only for hot keys.

    The other keys are shuffled once, and all of the scan's windows and aggregates reuse that shuffle.
    """
    regular_rows, hot_rows = split_hot_keys(df, keys)
    regular_result = scan(
        _UnslicedGroups(keys, order_by), regular_rows.repartition(*keys)
    )
    return union_all(
        regular_result, scan(OrderedGroups(keys, order_by), hot_rows)
    ).drop(_SLICE_COLUMN)


def join_as_of(probes: DataFrame, events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each probe row to the maximum ``event`` for its key at or before its ``moment``, dropping unmatched rows.

    Both inputs need the ``keys`` and a ``moment`` column. To get the latest event, make ``event`` a struct whose first
    field is its ``moment``. The inputs are unioned into one timeline rather than paired, so the cost is linear in both.
    """
    # Events have a null tie-breaker and sort first; probes with the same key and moment can still span slices.
    hashed_probes = probes.withColumn("tie_break", F.xxhash64(*probes.columns))
    timeline = union_all(hashed_probes, events.select(*keys, "moment", "event"))
    groups = OrderedGroups(keys, ["moment", "tie_break"])
    with_event = groups.running_max(groups.slice(timeline), "event", into="event")
    return with_event.filter("tie_break IS NOT NULL AND event IS NOT NULL").select(
        *probes.columns, "event"
    )
