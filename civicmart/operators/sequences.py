"""Skew-tolerant lag and lead over the ordered rows of each key.

A window processes all rows of a key in one task. That is the best plan for small keys, so they use
it. Hot keys are instead range-partitioned into evenly sized slices. Each slice is processed
independently, and only its boundary value is carried over to the adjacent slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.operators.frames import join_on
from civicmart.operators.ranking import max_row_per_group
from civicmart.operators.skew import find_hot_keys
from civicmart.session import checkpoint

_SLICE = "_slice"

# Takes a DataFrame and its key and order columns, and deduplicates on those columns.
Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]


def keep_greatest(columns: Sequence[str]) -> Reducer:
    """Return a reducer that deduplicates by keeping the row with the greatest ``columns``."""
    return lambda df, dedup_keys: max_row_per_group(df, dedup_keys, columns)


@dataclass(frozen=True)
class PartitionedSequences:
    """Rows partitioned so that any number of lags and leads over ``order`` share one shuffle."""

    keys: Sequence[str]
    order: Sequence[str]
    _small: DataFrame
    _sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        reduce: Reducer = lambda df, _: df,
        counted: DataFrame | None = None,
        gathered: bool = False,
    ) -> PartitionedSequences:
        """Partition a DataFrame by key, splitting hot keys into slices.

        Hot key detection takes an extra scan, so ``df`` should be materialized. If only a subset
        can contain repeated keys, pass it as ``counted`` to scan just that subset. Set ``gathered``
        to skip both detection and the shuffle when ``df`` is already partitioned by a subset of
        ``keys`` and has no hot keys.

        ``order`` must be unique within each key. If duplicates are possible, pass ``reduce`` to
        deduplicate them; for hot keys it runs before the shuffle into slices.
        """
        sort_keys = [*keys, *order]
        if gathered:
            return cls(keys, order, reduce(df, sort_keys))

        hot_keys = find_hot_keys(df if counted is None else counted, keys)
        if hot_keys is None:
            return cls(keys, order, reduce(df.repartition(*keys), sort_keys))

        small_df = reduce(df.filter(~hot_keys.holds).repartition(*keys), sort_keys)
        # toDF gives the hot rows fresh attribute IDs. Otherwise the final union would alias every
        # column, and the optimizer would propagate a wide struct's constraints for every
        # combination of aliases.
        hot_df = df.filter(hot_keys.holds).toDF(*df.columns)
        partitioned_df = reduce(hot_df, sort_keys).repartitionByRange(
            hot_keys.slices, *sort_keys
        )
        # Range bounds are sampled, so checkpoint to fix the slices before they are read twice.
        sliced_df = checkpoint(
            partitioned_df.withColumn(_SLICE, F.spark_partition_id())
        )
        return cls(
            keys, order, small_df, sliced_df.repartitionById(hot_keys.slices, _SLICE)
        )

    @property
    def rows(self) -> DataFrame:
        if self._sliced is None:
            return self._small
        return self._small.unionByName(self._sliced.drop(_SLICE))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> PartitionedSequences:
        """Apply ``func`` to filter rows, or add or replace columns other than keys and order."""
        sliced_df = None if self._sliced is None else func(self._sliced)
        return replace(self, _small=func(self._small), _sliced=sliced_df)

    def with_previous(self, name: str, value: Column) -> PartitionedSequences:
        """Add the last non-null ``value`` from the key's preceding rows, or null if there is none.

        A struct is never null, so passing one returns the values of the immediately preceding row.
        """
        return self.transform(lambda df: df.withColumn(name, value))._shift(name, "lag")

    def with_next(self, name: str, value: Column) -> PartitionedSequences:
        """Add the first non-null ``value`` from the key's following rows, or null if none."""
        return self.transform(lambda df: df.withColumn(name, value))._shift(
            name, "lead"
        )

    def _shift(self, name: str, direction: str) -> PartitionedSequences:
        def nearest_non_null(
            partition_keys: Sequence[str], order: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*partition_keys).orderBy(*order)
            return F.expr(f"{direction}(`{name}`) IGNORE NULLS").over(window)

        small_df = self._small.withColumn(name, nearest_non_null(self.keys, self.order))
        if self._sliced is None:
            return replace(self, _small=small_df)

        slice_keys = [*self.keys, _SLICE]
        boundary_agg = F.max_by if direction == "lag" else F.min_by
        # Only one key can span a slice boundary, so this has at most one row per slice.
        carryover_df = (
            self._sliced.groupBy(*slice_keys)
            .agg(
                boundary_agg(
                    name, F.when(F.isnotnull(name), F.struct(*self.order))
                ).alias(name)
            )
            .select(
                *slice_keys, nearest_non_null(self.keys, [_SLICE]).alias("_handed_over")
            )
            .filter("_handed_over IS NOT NULL")
        )
        sliced_df = (
            join_on(
                self._sliced,
                F.broadcast(carryover_df),
                slice_keys,
                "left",
                null_safe=True,
            )
            .withColumn(
                name,
                F.coalesce(nearest_non_null(slice_keys, self.order), "_handed_over"),
            )
            .drop("_handed_over")
        )
        return replace(self, _small=small_df, _sliced=sliced_df)
