"""Hot key detection and skew-tolerant joins.

Two session settings control the thresholds. They affect only the query plan, never the result.
"""

import math
import statistics
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from civicmart.functions.rows import sum_or_zero
from civicmart.operators.frames import join_on
from civicmart.session import IntSetting

# Maximum estimated size of a table to broadcast.
BROADCAST_THRESHOLD_BYTES = IntSetting("spark.civicmart.broadcastBytes", 64 * 1024**2)
# Keys with at most this many rows are never worth splitting.
HOT_KEY_ROWS = IntSetting("spark.civicmart.hotKeyRows", 10_000)

HASH_BUCKETS = 4096
# Salt only the largest keys. Any key beyond this limit accounts for under 0.1% of the rows.
MAX_SALTED_KEYS = 1000
MAX_SALTS = 1024


@dataclass(frozen=True)
class HotKeys:
    """The result of hot key detection.

    ``holds`` is a predicate matching the hot keys and the few others that share their hash buckets.
    ``slices`` is the number of evenly sized partitions those rows need to avoid straggler tasks.
    """

    holds: Column
    slices: int


def hash_bucket(keys: Sequence[str]) -> Column:
    """Hash the key columns into one of ``HASH_BUCKETS`` buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(HASH_BUCKETS))


def count_rows_per_bucket(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Count rows per hash bucket, an upper bound on the row count of each key in the bucket.

    Only the key columns are read, and each task shuffles at most ``HASH_BUCKETS`` partial counts.
    """
    return dict(rows.groupBy(hash_bucket(keys)).count().collect())


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys that would make their partition over 25% larger than the rest, or None."""
    spark = rows.sparkSession
    counts = count_rows_per_bucket(rows, keys)
    median = statistics.median(counts.get(bucket, 0) for bucket in range(HASH_BUCKETS))
    rows_per_task = sum(counts.values()) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    threshold = max(HOT_KEY_ROWS.value(spark), rows_per_task / 4)
    hot_buckets = {
        bucket: count for bucket, count in counts.items() if count - median > threshold
    }
    if not hot_buckets:
        return None
    return HotKeys(
        hash_bucket(keys).isin(*hot_buckets),
        math.ceil(sum(hot_buckets.values()) / threshold),
    )


def repartition_unless_skewed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key so that downstream per-key operations need no further shuffle.

    If any key is hot, return the input unchanged so each operation pre-aggregates before shuffling.
    """
    return rows if find_hot_keys(rows, keys) else rows.repartition(*keys)


def estimated_bytes(table: DataFrame) -> Column:
    """Return an aggregate expression for an upper-bound estimate of the table's size in bytes."""
    return sum_or_zero(F.expr(" + ".join(map(_field_bytes_sql, table.schema))))


def fits_broadcast(table: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether a table is small enough to broadcast.

    Scans the table unless ``size_bytes`` provides its ``estimated_bytes`` from an earlier pass.
    """
    if size_bytes is None:
        [(size_bytes,)] = table.agg(estimated_bytes(table)).collect()
    return size_bytes <= BROADCAST_THRESHOLD_BYTES.value(table.sparkSession)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    A small table is broadcast to avoid shuffling ``rows``; otherwise a salted join is used.
    Estimating the size scans ``table``, so it should be materialized or cheap to compute.
    """
    return choose_join_strategy(table)(rows, table, keys, how, null_safe)


def choose_join_strategy(
    table: DataFrame, size_bytes: int | None = None
) -> Callable[..., DataFrame]:
    """Return the join function that ``lookup_join`` would use for this table.

    This lets several joins with the table, or with others of the same size, share one estimate.
    """
    return _broadcast_join if fits_broadcast(table, size_bytes) else salted_join


def _broadcast_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    return join_on(rows, F.broadcast(table), keys, how, null_safe)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Shuffle join, salting each hot key of ``rows`` in proportion to its row count.

    Only the ``table`` rows for hot keys are replicated. Salts are derived from a row hash, so
    partitioning is deterministic across task retries.
    """
    rows_per_salt = HOT_KEY_ROWS.value(rows.sparkSession)
    hot_keys_df = F.broadcast(
        rows.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(MAX_SALTS))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = join_on(df, hot_keys_df, keys, "left", null_safe=True)
        return joined_df.withColumn("_salt", salt).drop("_salts")

    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    salted_df = add_salt(rows, F.pmod(F.xxhash64(*hashable_cols), num_salts))
    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return join_on(salted_df, replicated_df, [*keys, "_salt"], how, null_safe).drop(
        "_salt"
    )


def _field_bytes_sql(field: StructField) -> str:
    """Return a SQL expression for an upper-bound estimate of a field's size in bytes per row."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return "16L"
    return f"16L + 2 * coalesce(octet_length(to_json(`{field.name}`)), 0)"
