"""Select the top N rows per group.

Filtering on ``row_number`` lets Spark apply the group limit within each input partition, before the
shuffle. Each group therefore shuffles at most N rows per partition, regardless of its size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order``, numbered from 1 in ``rank_col``."""
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(f"`{rank_col}` <= {n}").withColumn(
        rank_col, F.expr(f"bigint(`{rank_col}`)")
    )


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per group, sorted by the ``order`` columns descending, nulls last."""
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )
