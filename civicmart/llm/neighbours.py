"""Approximate nearest neighbour search by Euclidean distance over sharded proximity graphs.

Vectors are hash-partitioned into shards of bounded size regardless of their distribution, and a
robust-pruned graph is built for each shard. Each block of queries runs a beam search on every
shard, and the per-shard results are merged. Reported distances are exact, in double precision.

Input tables have an integer ``vec_id`` and an ``embedding``. Rows with a null id are excluded, as
are vectors that are null, empty or zero or have a null or non-finite component. Vectors are only
compared with those of the same dimension. Rows that share an id count as one item, using their
minimum distance. Other columns are ignored.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.rows import sum_or_zero
from civicmart.llm import arrays
from civicmart.llm.proximity_graph import (
    BATCH_SIZE,
    GraphSettings,
    beam_search,
    build_graph,
)
from civicmart.operators.skew import lookup_join
from civicmart.session import checkpoint

SHARD_ROWS = 4096
QUERY_BLOCK_ROWS = 8192
MAX_TASKS = 100_000

_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a shard's points and graph, a batch of queries and the minimum candidate count per query.
# Returns the candidate pairs as parallel arrays of query indices and node indices.
_CandidateGenerator = Callable[
    [np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]
]


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Build the index as a regular DataFrame with one row per node of each shard's graph.

    The columns are ``dims``, ``shard``, ``node``, ``embedding``, the node's ``neighbours``, and the
    ``vec_ids`` of the shard's rows that have exactly this vector.
    """

    def index_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        points, row_to_node = np.unique(
            _to_embedding_matrix(rows), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(points))
        points = points[permutation]
        row_to_node = np.argsort(permutation)[row_to_node.ravel()]
        graph = build_graph(points, settings)
        row_order = np.argsort(row_to_node, kind="stable")
        id_offsets = arrays.run_offsets(row_to_node[row_order])
        edge_offsets = arrays.lengths_to_offsets((graph >= 0).sum(axis=1))
        return (
            rows.select(["dims", "shard", "embedding"])
            .take(row_order[id_offsets[:-1]])
            .append_column("node", pa.array(np.arange(len(points), dtype=np.int32)))
            .append_column(
                "neighbours",
                arrays.to_list_array(graph[graph >= 0].astype(np.int32), edge_offsets),
            )
            .append_column(
                "vec_ids",
                arrays.to_list_array(rows["vec_id"].to_numpy()[row_order], id_offsets),
            )
        )

    sharded, shard_counts = _partition_vectors(vectors, shard_rows, "shard")
    schema = (
        f"dims int, shard long, embedding {dict(sharded.dtypes)['embedding']}, node int, "
        "neighbours array<int>, vec_ids array<long>"
    )
    repartitioned = sharded.repartition(
        _choose_num_tasks(shard_counts, "parts"), "dims", "shard"
    )
    return checkpoint(
        repartitioned.groupBy("dims", "shard").applyInArrow(index_shard, schema)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, beam: int = 64
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours, excluding its own id.

    The columns are ``query_id``, ``rank`` (one-based), ``vec_id`` and the distance ``score``. Ties
    are broken by ascending id. If there are fewer than ``k`` other rows, all are returned. A wider
    ``beam`` improves recall, which can be checked with ``measure_recall``.
    """
    return _find_nearest_neighbours(
        index, queries, k, partial(_beam_search_candidates, beam=beam)
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 10, beam: int = 64
) -> float:
    """Return the fraction of the true ``k`` nearest neighbours that ``search_index`` finds.

    Ground truth comes from a brute-force search of every shard for each query block. A row that
    ties with the last true neighbour counts as a hit. Recall is 1 if there are no true neighbours.
    """
    exact_by_query = _find_nearest_neighbours(
        index, queries, k, _brute_force_candidates
    ).groupBy("query_id")
    ground_truth = exact_by_query.agg(
        F.count("*").alias("wanted"), F.max("score").alias("reach")
    )
    joined = ground_truth.join(
        search_index(index, queries, k, beam), "query_id", "left"
    )
    hit_counts = joined.groupBy("query_id", "wanted").agg(
        F.expr("count_if(score <= reach) hits")
    )
    [(num_hits, num_expected)] = hit_counts.agg(
        sum_or_zero("hits"), sum_or_zero("wanted")
    ).collect()
    return num_hits / num_expected if num_expected else 1.0


def _find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    generate_candidates: _CandidateGenerator,
) -> DataFrame:
    """Cogroup each query block with each shard and keep the top ``k`` candidates per query."""

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(nodes) and len(query_block)):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        return pa.Table.from_batches(
            _search_shard(nodes.sort_by("node"), query_block, k, generate_candidates),
            _SEARCH_RESULT_SCHEMA,
        )

    def replicate_rows(rows: DataFrame, counts: DataFrame, name: str) -> DataFrame:
        partition_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        replicated = (
            lookup_join(rows, counts, ["dims"])
            .withColumn(name, partition_ids)
            .drop("parts")
        )
        return replicated.repartition(num_tasks, "dims", "shard", "block")

    queries, block_counts = _partition_vectors(queries, QUERY_BLOCK_ROWS, "block")
    shard_counts = checkpoint(
        index.groupBy("dims").agg((F.max("shard") + 1).alias("parts"))
    )
    num_tasks = _choose_num_tasks(
        shard_counts.toDF("dims", "shards").join(block_counts, "dims"), "shards * parts"
    )
    candidates = (
        replicate_rows(index, block_counts, "block")
        .groupBy("dims", "shard", "block")
        .cogroup(
            replicate_rows(queries, shard_counts, "shard").groupBy(
                "dims", "shard", "block"
            )
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _partition_vectors(
    vectors: DataFrame, rows_per_partition: int, name: str
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows with a partition id, and the partition count (``parts``) per dimension."""
    is_finite = (
        "forall(embedding, x -> x is not null and abs(double(x)) < double('inf'))"
    )
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        f"vec_id is not null and {is_finite} and exists(embedding, x -> x != 0)"
    )
    rows = checkpoint(rows.distinct().withColumn("dims", F.size("embedding")))
    counts = checkpoint(
        rows.groupBy("dims").agg(
            F.ceil(F.count("*") / rows_per_partition).alias("parts")
        )
    )
    partition_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.col("parts"))
    return (
        lookup_join(rows, counts, ["dims"])
        .withColumn(name, partition_id)
        .drop("parts"),
        counts,
    )


def _choose_num_tasks(counts: DataFrame, group_count_expr: str) -> int:
    """Choose enough tasks that few groups share one. Spark would otherwise coalesce by size."""
    [(num_groups,)] = counts.selectExpr(f"sum({group_count_expr})").collect()
    return min(4 * (num_groups or 1), MAX_TASKS)


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        arrays.from_list_array(rows["embedding"])[0]
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _beam_search_candidates(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, least: int, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    beams, _ = beam_search(points, graph, queries, max(beam, least))
    return np.nonzero(beams >= 0)[0], beams[beams >= 0]


def _brute_force_candidates(
    points: np.ndarray, _graph: np.ndarray, queries: np.ndarray, least: int
) -> tuple[np.ndarray, np.ndarray]:
    sq_norm_sums = np.add.outer((queries**2).sum(axis=1), (points**2).sum(axis=1))
    sq_distances = sq_norm_sums - 2 * queries @ points.T
    # The subtraction loses precision, so keep every node that could be among the nearest.
    tolerance = 1e-12 * sq_norm_sums
    return np.nonzero(
        sq_distances - tolerance
        <= np.partition(sq_distances + tolerance, least - 1)[:, [least - 1]]
    )


def _search_shard(
    nodes: pa.Table,
    query_block: pa.Table,
    k: int,
    generate_candidates: _CandidateGenerator,
) -> Iterator[pa.RecordBatch]:
    points = _to_embedding_matrix(nodes)
    neighbours, edge_offsets = arrays.from_list_array(nodes["neighbours"])
    graph = np.full((len(nodes), max(np.diff(edge_offsets).max(), 1)), -1)
    graph[np.arange(graph.shape[1]) < np.diff(edge_offsets)[:, None]] = neighbours
    vec_ids, id_offsets = arrays.from_list_array(nodes["vec_ids"])
    # Request enough nodes to cover k ids other than the query's own, even with duplicate ids.
    min_candidates = min(
        k + 1 + len(vec_ids) - len(arrays.distinct(vec_ids)), len(nodes)
    )

    for batch in query_block.to_batches(BATCH_SIZE):
        queries = _to_embedding_matrix(batch)
        query_idx, node_idx = generate_candidates(
            points, graph, queries, min_candidates
        )
        distances = np.linalg.norm(points[node_idx] - queries[query_idx], axis=1)
        # Among identical vectors, only the k smallest ids other than the query's can be in the top k.
        counts = np.minimum(np.diff(id_offsets)[node_idx], k + 1)
        candidates = pa.table(
            [
                np.repeat(batch["vec_id"].to_numpy()[query_idx], counts),
                vec_ids[arrays.concat_ranges(id_offsets[node_idx], counts)],
                np.repeat(distances, counts),
            ],
            schema=_SEARCH_RESULT_SCHEMA,
        ).to_pandas()
        candidates = candidates[
            candidates["query_id"] != candidates["vec_id"]
        ].sort_values(["score", "vec_id"])
        top_k = (
            candidates.drop_duplicates(["query_id", "vec_id"])
            .groupby("query_id")
            .head(k)
        )
        yield pa.RecordBatch.from_pandas(
            top_k, _SEARCH_RESULT_SCHEMA, preserve_index=False
        )
