"""Change data capture: compute and apply the differences between two table snapshots."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from civicmart.functions.rows import sum_or_zero
from civicmart.operators.frames import join_on
from civicmart.operators.skew import (
    fits_broadcast,
    choose_join_strategy,
    estimated_bytes,
)

# Tombstone flag: marks a change record as a delete of its key.
DELETED = "_deleted"
MAX_KEY_RANGES = 48


def apply_changes(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert and delete rows by key.

    ``changes`` must have the columns of ``df`` plus ``DELETED``, and at most one row per key.
    """
    unchanged = join_on(df, changes.select(*key), key, "left_anti", null_safe=True)
    return unchanged.unionByName(changes.filter(f"NOT {DELETED}").select(*df.columns))


def filter_by_changed_keys(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in a much smaller set of changes.

    Range predicates on the changed keys are pushed down to the scan. Keys are issued in order and
    changes mostly affect recent ones, so this skips most of an incrementally loaded table. A few
    old keys only add ranges of their own.
    """
    changed_keys = changes.select(key)
    candidates, key_bytes = _filter_by_key_ranges(df, changed_keys, key)
    return choose_join_strategy(changed_keys, key_bytes)(
        candidates, changed_keys, [key], "left_semi"
    )


def prefilter_by_changed_keys(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Filter like ``filter_by_changed_keys`` but without a shuffle, for use before grouping by key.

    If the changed keys are too large to broadcast, the result also includes all rows of the other
    keys in their ranges.
    """
    changed_keys = changes.select(key)
    candidates, key_bytes = _filter_by_key_ranges(df, changed_keys, key)
    if not fits_broadcast(changed_keys, key_bytes):
        return candidates
    return candidates.join(F.broadcast(changed_keys), key, "left_semi")


def _filter_by_key_ranges(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, int]:
    """Return the rows within the ranges covering ``keys_df``, and the keys' size in bytes."""
    ranges = _compute_key_ranges(keys_df, key)
    predicates = (F.col(key).between(span.least, span.greatest) for span in ranges)
    return df.filter(reduce(or_, predicates, F.lit(False))), sum(
        span.bytes for span in ranges
    )


def _compute_key_ranges(keys_df: DataFrame, key: str) -> list[Row]:
    """Partition the keys into a few ranges, ``least`` to ``greatest``, with sizes in ``bytes``.

    Keys are grouped by prefix, dropping as few trailing characters as ``MAX_KEY_RANGES`` allows.
    """
    suffix_length = F.explode(F.array(*map(F.lit, (3, 4, 6, 2**30)))).alias("ignored")
    prefix = F.left(F.col(key), F.length(key) - F.col("ignored"))
    ranges = keys_df.select(key, suffix_length).groupBy("ignored", prefix)
    ranges = ranges.agg(
        F.min(key).alias("least"),
        F.max(key).alias("greatest"),
        estimated_bytes(keys_df).alias("bytes"),
    )
    candidates = ranges.orderBy(F.desc("ignored")).limit(MAX_KEY_RANGES + 1).collect()
    if len(candidates) > MAX_KEY_RANGES:
        candidates = [row for row in candidates if row.ignored > candidates[-1].ignored]
    return [row for row in candidates if row.ignored == candidates[-1].ignored]


def compare_by_key(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per key in either snapshot, with its ``change_kind``.

    The kind is inserted, deleted, updated or unchanged. Rows carry their new values, or their old
    ones if deleted. Comparisons are null-safe for both keys and values.
    """

    def pack_structs(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.struct(*key).alias("_key"), F.struct(*after.columns).alias(name)
        )

    change_kind = F.expr(
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' "
        "WHEN old = new THEN 'unchanged' ELSE 'updated' END"
    )
    joined = pack_structs(before, "old").join(
        pack_structs(after, "new"), "_key", "full"
    )
    latest = joined.select(
        F.coalesce("new", "old").alias("row"), change_kind.alias("change_kind")
    )
    return latest.select("row.*", "change_kind")


def compute_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the changes that ``apply_changes`` needs to turn ``before`` into ``after``."""
    changed = compare_by_key(before, after, key).filter("change_kind != 'unchanged'")
    return changed.withColumn(DELETED, F.expr("change_kind = 'deleted'")).drop(
        "change_kind"
    )


def count_unmatched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row with each side's total and unmatched row counts, compared as multisets."""
    combined = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    row_counts = combined.groupBy(*left.columns).agg(
        F.expr("count_if(_left) AS _on_left"),
        F.expr("count_if(NOT _left) AS _on_right"),
    )
    return row_counts.agg(
        sum_or_zero("_on_left").alias("left_rows"),
        sum_or_zero("_on_right").alias("right_rows"),
        sum_or_zero(F.expr("greatest(_on_left - _on_right, 0)")).alias("only_left"),
        sum_or_zero(F.expr("greatest(_on_right - _on_left, 0)")).alias("only_right"),
    )
