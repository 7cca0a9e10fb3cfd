"""Stateful aggregations shared by the streaming jobs. They run in update output mode."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.plans.staging import DEDUP_ORDER, pack_fields, raw_fields, cast_requests


def latest_states(raw_stream: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the latest staged record so far for each request affected by a micro-batch.

    ``dropDuplicates`` would keep the first row to arrive; this keeps the latest load in any order.
    """
    latest_df = (
        pack_fields(raw_stream, raw_fields(attributes))
        .groupBy("unique_key")
        .agg(F.max(F.struct(*DEDUP_ORDER)).alias("winner"))
        .select("unique_key", "winner._loaded_at", "winner.fields.*")
    )
    return cast_requests(latest_df, attributes)


def aggregate_with_new_flag(
    stream: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Aggregate by ``keys``, setting ``is_new`` for groups first seen in the current micro-batch.

    In a stream, ``current_timestamp`` is the batch timestamp and is stable across retries. Unlike
    ``dropDuplicates``, this combines duplicates before the shuffle, so they cannot cause task skew.
    """
    is_new = F.expr("min(_batch_time) = max(_batch_time) AS is_new")
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(is_new, *aggs)
