"""Shared helpers for document tables: row keys and bounded sampling.

A document table has an integer ``doc_id`` and a ``text`` column. Either may be null or duplicated.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.operators.skew import lookup_join
from civicmart.session import checkpoint

# Approximate number of rows sampled from each hash bucket.
LANE_ROWS = 25


def row_key() -> Column:
    """Return a hash key that identifies a row by its ``doc_id`` and ``text``."""
    return F.xxhash64("doc_id", "text")


def pack_row_struct(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``extra_cols`` without name clashes."""
    return docs.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in extra_cols.items())
    )


def unpack_row_struct(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(F.col("row").getField(name).alias(name) for name in input_cols), *result_cols
    )


def sample_per_class(rows: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows per ``label_col`` value, based on the ``text_key`` hash.

    Keys must be unique within a class. ``weight`` is the number of input rows each sampled row
    represents. Classes are downsampled and then ranked within hash buckets, so no single task has
    to process an entire class.
    """
    rows = checkpoint(rows)
    class_sizes = checkpoint(
        rows.groupBy(label_col).agg(F.count("*").alias("class_size"))
    )
    uniform_hash = F.col("text_key") / 2.0**64 + 0.5
    size = F.col("class_size")
    downsampled = lookup_join(rows, class_sizes, [label_col]).filter(
        uniform_hash * size <= 2 * limit + LANE_ROWS
    )
    n_buckets = math.ceil(limit / LANE_ROWS)
    window = Window.partitionBy(
        label_col, F.pmod("text_key", F.lit(n_buckets))
    ).orderBy("text_key")
    ranked = downsampled.withColumn("place", F.row_number().over(window))
    sampled = ranked.filter((size <= limit) | (F.col("place") <= limit // n_buckets))
    weight = F.greatest(size / limit, F.lit(1.0))
    return checkpoint(sampled.withColumn("weight", weight).drop("place", "class_size"))


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` from ``docs`` onto a sample by ``text_key``, the ``xxhash64`` of the text."""
    keyed_texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    return lookup_join(keyed_texts, sample, ["text_key"]).distinct()
