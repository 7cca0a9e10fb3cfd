"""Paginate an ordered DataFrame without shuffling it into a single partition."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from civicmart.functions import ColumnOrName
from civicmart.session import checkpoint

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_INDEX_BITS = 33
# Partitions with fewer pages than this are not worth the task overhead.
MIN_PAGES_PER_PARTITION = 16


def sort_into_ranges(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``range_no`` and a ``position`` within it.

    The remaining columns break ties, so row numbering is deterministic across task retries.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order, *df.columns)
    return sorted_df.withColumns(
        {
            "range_no": F.spark_partition_id(),
            "position": F.monotonically_increasing_id().bitwiseAND(
                2**_ROW_INDEX_BITS - 1
            ),
        }
    )


def with_position(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``position``, the zero-based row index in the global sort order."""
    # Range bounds are sampled, so checkpoint to fix the partitions before counting their rows.
    sorted_df = checkpoint(sort_into_ranges(df, order))
    counts = dict(sorted_df.groupBy("range_no").count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    range_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    )
    return sorted_df.withColumn("position", range_offset + F.col("position")).drop(
        "range_no"
    )


def get_page(
    df: DataFrame, order: Sequence[ColumnOrName], limit: int, offset: int = 0
) -> DataFrame:
    """Return one page of rows with their ``position``. Cost does not grow with ``offset``."""
    return with_position(df, order).filter(
        F.col("position").between(offset, offset + limit - 1)
    )


def repartition_on_page_boundaries(
    df: DataFrame, order: Sequence[str], page_size: int
) -> DataFrame:
    """Sort into range partitions aligned to page boundaries, shuffling the full rows only once.

    Boundaries are computed in one extra scan of just the ``order`` columns. Rows with equal sort
    keys stay in the same partition.
    """
    _check_page_size(page_size)
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    observation = Observation()
    keys_df = checkpoint(
        df.select(*order).observe(observation, F.count("*").alias("total"))
    )
    total, bounds = observation.get["total"], []
    range_size = page_size * max(
        MIN_PAGES_PER_PARTITION, math.ceil(total / num_tasks / page_size)
    )
    if total > range_size:
        indexed_df = with_position(keys_df, order)
        bounds_df = indexed_df.filter(f"position > 0 AND position % {range_size} = 0")
        bounds = sorted(bounds_df.collect(), key=lambda row: row.position)

    def partition_id(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        bound = F.struct(*(F.lit(bounds[mid][name]).alias(name) for name in order))
        return F.when(F.struct(*order) < bound, partition_id(low, mid)).otherwise(
            partition_id(mid + 1, high)
        )

    return df.repartitionById(
        len(bounds) + 1, partition_id(0, len(bounds))
    ).sortWithinPartitions(*order)


def group_into_pages(
    df: DataFrame, columns: Sequence[str], page_size: int
) -> DataFrame:
    """Aggregate rows by ``position`` into one row per page: ``page_offset`` and ``records``."""
    _check_page_size(page_size)
    offset = F.expr(f"position div {page_size} * {page_size}").alias("page_offset")
    indexed_record = F.struct("position", F.struct(*columns).alias("record"))
    records = F.sort_array(F.collect_list(indexed_record))["record"]
    return df.groupBy(offset).agg(records.alias("records"))


def _check_page_size(page_size: int) -> None:
    if page_size < 1:
        raise ValueError(f"A page holds at least one record, not {page_size}")
