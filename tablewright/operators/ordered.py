"""Order-dependent operations that avoid sending an entire table or hot key to a single task.

Rows are range-partitioned into slices, which are consecutive ranges of the sort order. Each slice is
processed independently and then combined with carry-over values from the other slices. There is at most
one carry-over row per slice, so they are always small enough to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.operators.grouping import count_by, find_oversized_groups
from tablewright.operators.joins import lookup
from tablewright.schemas import create_local_df
from tablewright.scratch import checkpoint

MAX_WINDOW_ROWS = 250_000

_SLICE = "_slice"
# ``monotonically_increasing_id`` stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def position_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id() % (1 << _POSITION_BITS)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    alias: str,
    *,
    slices: int | None = None,
) -> DataFrame:
    """Sort rows and assign consecutive row numbers from 1. Output partitions follow the sort order."""
    partitioned = (
        df.repartitionByRange(slices, *order_by)
        if slices
        else df.repartitionByRange(*order_by)
    )
    position = position_in_partition()
    # Range boundaries are sampled, so checkpoint to keep them stable before counting.
    sliced = checkpoint(
        partitioned.sortWithinPartitions(*order_by).withColumns(
            {_SLICE: F.spark_partition_id(), "_position": position}
        )
    )
    rows_per_slice = dict(sorted(count_by(sliced, [_SLICE]).collect()))
    slice_starts = zip(
        rows_per_slice, accumulate(rows_per_slice.values(), initial=1), strict=False
    )
    offsets = create_local_df(
        df.sparkSession, slice_starts, f"{_SLICE} int, _first bigint"
    )
    with_offsets = sliced.join(F.broadcast(offsets), _SLICE)
    return with_offsets.select(
        (F.col("_first") + F.col("_position")).alias(alias), *df.columns
    )


def ranks_by_score(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Return the descending ``rank`` of each distinct score per key, with the key's row count as ``group_rows``.

    Joining the result back is equivalent to a ``rank`` window. The window here runs over a key's distinct
    scores rather than its rows, so it suits scores with many ties, such as grades and counts.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(score_col))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count_by(df, [*keys, score_col], "_tied").select(
        *keys,
        score_col,
        (F.sum("_tied").over(rank_window) - F.col("_tied") + 1).alias("rank"),
        F.sum("_tied").over(group_window).alias("group_rows"),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window operations over rows that are totally ordered within each key."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_window_rows: int = MAX_WINDOW_ROWS,
    ) -> Self:
        """Use plain windows if no key has more than ``max_window_rows`` rows, and slices otherwise."""
        if find_oversized_groups(df, keys, max_window_rows).isEmpty():
            return cls(df, keys, order_by)
        return cls.sliced(df, keys, order_by)

    @classmethod
    def sliced(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Range-partition the rows into slices, for groups that are known to be large."""
        partitioned = df.repartitionByRange(*keys, *order_by)
        return cls(
            checkpoint(partitioned.withColumn(_SLICE, F.spark_partition_id())),
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including the columns added so far."""
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> Self:
        """Filter the rows that subsequent operations apply to."""
        filtered = self._rows.where(condition)
        return replace(
            self, _rows=checkpoint(filtered) if self._is_sliced() else filtered
        )

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the previous row's value (``lag``), or null for a key's first row. ``value`` must not be null."""
        last_in_slice = F.max_by(value, F.struct(*self._order))
        df = self._with_carry(
            last_in_slice, F.lag("_summary").over(self._across_slices())
        )
        return self._with(
            df, name, F.coalesce(F.lag(value).over(self._within_slice()), "_carry")
        )

    def with_next(self, name: str, value: Column) -> Self:
        """Add the next row's value (``lead``), or null for a key's last row. ``value`` must not be null."""
        first_in_slice = F.min_by(value, F.struct(*self._order))
        df = self._with_carry(
            first_in_slice, F.lead("_summary").over(self._across_slices())
        )
        return self._with(
            df, name, F.coalesce(F.lead(value).over(self._within_slice()), "_carry")
        )

    def with_latest(self, name: str, value: Column) -> Self:
        """Add the key's last non-null value up to and including the current row (forward fill)."""
        last_in_slice = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self._order))
        )
        df = self._with_carry(
            last_in_slice,
            F.last("_summary", ignorenulls=True).over(self._earlier_slices()),
        )
        return self._with(
            df,
            name,
            F.coalesce(
                F.last(value, ignorenulls=True).over(self._rows_so_far()), "_carry"
            ),
        )

    def with_running_sum(self, name: str, value: Column) -> Self:
        """Add the running sum of ``value`` per key, including the current row."""
        df = self._with_carry(
            F.sum(value), F.sum("_summary").over(self._earlier_slices())
        )
        return self._with(
            df, name, F.sum(value).over(self._rows_so_far()) + F.zeroifnull("_carry")
        )

    def _is_sliced(self) -> bool:
        return _SLICE in self._rows.columns

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(
            *self._keys, *([_SLICE] if self._is_sliced() else [])
        ).orderBy(*self._order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(_SLICE)

    def _rows_so_far(self) -> WindowSpec:
        return self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def _earlier_slices(self) -> WindowSpec:
        return self._across_slices().rowsBetween(Window.unboundedPreceding, -1)

    def _with_carry(self, summary: Column, carry: Column) -> DataFrame:
        """Add ``_carry``, computed from the ``_summary`` aggregate of each of the key's slices."""
        if not self._is_sliced():
            return self._rows.withColumn("_carry", F.lit(None))
        join_keys = [*self._keys, _SLICE]
        carry_df = (
            self._rows.groupBy(*join_keys)
            .agg(summary.alias("_summary"))
            .select(*join_keys, carry.alias("_carry"))
        )
        return lookup(
            self._rows, F.broadcast(carry_df.where(F.isnotnull("_carry"))), join_keys
        )

    def _with(self, df: DataFrame, name: str, value: Column) -> Self:
        return replace(self, _rows=df.withColumn(name, value).drop("_carry"))


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    clock: Sequence[str],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Join each event to the latest state of its key at or before the event's time.

    Both tables have the ``clock`` columns; the first is the time and the others break ties between states.
    The tables are unioned and forward-filled, since a range join would pair all events and states of a key.
    """
    time_col, *tiebreakers = clock
    state = F.struct(*(name for name in states.columns if name not in (*keys, *clock)))
    timeline = states.select(*keys, *clock, state.alias("_state")).unionByName(
        events, allowMissingColumns=True
    )
    timeline = timeline.withColumn("_is_event", F.isnull("_state"))
    ordered = OrderedGroups.of(
        timeline, keys, [time_col, "_is_event", *tiebreakers], max_window_rows
    )
    return (
        ordered.with_latest("_state", F.col("_state"))
        .rows.where("_is_event")
        .select(*events.columns, "_state.*")
    )


def median_by(
    df: DataFrame, keys: Sequence[str], value: Column, alias: str
) -> DataFrame:
    """Compute the exact median per key for groups of any size, skipping nulls and keys with only null values.

    Spark's built-in ``median`` holds all distinct values of a key in the memory of a single task.
    """
    values = df.select(*keys, value.alias("_value")).where(F.isnotnull("_value"))
    histogram = OrderedGroups.sliced(
        count_by(values, values.columns, "_copies"), keys, ["_value"]
    )
    totals = histogram.rows.groupBy(*keys).agg(F.sum("_copies").alias("_total"))
    cumulative = lookup(
        histogram.with_running_sum("_up_to", F.col("_copies")).rows, totals, keys
    )
    middle_values = cumulative.where(
        "2 * _up_to >= _total AND 2 * (_up_to - _copies) <= _total"
    )
    return middle_values.groupBy(*keys).agg(
        ((F.min("_value") + F.max("_value")) / 2).alias(alias)
    )
