"""Helpers for creating, unioning and joining DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of strings, numbers and booleans without starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    parsed = F.from_json(F.lit(json.dumps(records)), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(parsed)).limit(len(records))


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``keys`` (inner, left, semi or anti). With ``null_safe``, null keys match."""
    if not null_safe:
        return left.join(right, list(keys), how)
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())
