"""Reshard documents with minimal data movement.

New shard i corresponds to old shard i. A minimum-cost flow from the old shard sizes to the new
shard capacities determines how many bytes to transfer. The flow network has a few nodes per shard
and uses no document-level data. Each old shard then fills its transfers with whole *blocks* (hash
partitions of its texts), and only shards that gain or lose a block are rewritten.

A row's size is the UTF-8 length of its text (0 if null) plus ``ROW_BYTES``. Identical texts in an
old shard move together unless they exceed a quarter of a shard. IDs may be null, and every row,
including duplicates, gets its own slot. Capacities are met as closely as whole blocks allow, and an
empty table produces empty shards. Existing ``shard`` and ``slot`` columns are overwritten.
"""

import heapq
import re
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicmart.llm.documents import pack_row_struct, unpack_row_struct
from civicmart.llm.flow import Arc, min_cost_flow
from civicmart.operators.skew import lookup_join
from civicmart.session import checkpoint, stored

ROW_BYTES = 16
BLOCKS_PER_SHARD = 256
# Per-byte cost of a transfer within a rack, and the additional cost of a cross-rack transfer.
MOVE_COST, RACK_COST = 2, 1

_BLOCK_KEYS = ["old_shard", "block", "piece"]
_SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?"

# Either the number of equal-sized shards or the capacity of each shard in bytes.
Capacities = int | Sequence[int]
RackOf = Callable[[int], Hashable]


class Transfer(NamedTuple):
    """Bytes assigned from an old shard to a new shard. No data moves if the two are the same."""

    old_shard: int
    shard: int
    size: int


def row_size() -> Column:
    """Return a row's size in bytes: its text length plus a fixed overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def plan_transfers(
    old_sizes: Mapping[int, int],
    capacities: Sequence[int],
    get_rack: RackOf | None = None,
) -> list[Transfer]:
    """Plan transfers that minimise total bytes moved, breaking ties by cross-rack traffic."""
    total_bytes = sum(old_sizes.values())
    if not capacities or min(capacities) < 0 or sum(capacities) < total_bytes:
        raise ValueError(
            f"Capacities of {sum(capacities)} bytes cannot hold {total_bytes}"
        )
    get_rack = get_rack or (lambda shard: None)
    # Route transfers through one node per rack to avoid an arc for every pair of shards.
    arcs = []
    for shard, size in sorted(old_sizes.items()):
        arcs.append(Arc("source", ("old", shard), size, 0))
        arcs.append(Arc(("old", shard), ("new", shard), size, 0))
        arcs.append(Arc(("old", shard), ("rack", get_rack(shard)), size, MOVE_COST))
    for shard, capacity in enumerate(capacities):
        arcs.append(Arc(("rack", get_rack(shard)), ("new", shard), capacity, 0))
        arcs.append(Arc(("new", shard), "sink", capacity, 0))
    for rack in dict.fromkeys(
        map(get_rack, [*sorted(old_sizes), *range(len(capacities))])
    ):
        arcs.append(Arc(("rack", rack), "between racks", total_bytes, RACK_COST))
        arcs.append(Arc("between racks", ("rack", rack), total_bytes, 0))
    return _decompose_flow(arcs, min_cost_flow(arcs, "source", "sink"))


def assign_shards(
    docs: DataFrame, capacities: Capacities, get_rack: RackOf | None = None
) -> DataFrame:
    """Reassign rows from their current ``shard`` (null if unassigned) and add a ``slot`` column.

    Slots are contiguous from 0 in each shard. Rows are sorted by shard and slot, ready to write.
    """
    rows, blocks = _plan_blocks(docs, capacities, get_rack)
    return _assign_slots(rows, blocks)


def with_file_numbers(docs: DataFrame) -> DataFrame:
    """Set ``shard`` to the index of each row's input file, if any, with files sorted by name."""
    return _with_shards(
        docs, {file: idx for idx, file in enumerate(sorted(docs.inputFiles()))}
    )


def reshard_files(
    spark: SparkSession,
    shard_paths: Sequence[str | None],
    output_dir: str,
    capacities: Capacities,
    get_rack: RackOf | None = None,
) -> list[str | None]:
    """Reshard stored shards and return the path of each new shard, or None if it is empty.

    Each shard is an absolute path to a Parquet file or to a directory written by this function.
    Changed shards are written to ``output_dir``, which must not exist yet. Unchanged shards keep
    their paths, and nothing is deleted.
    """
    rows, blocks = _plan_blocks(read_shards(spark, shard_paths), capacities, get_rack)
    shard_pairs = blocks.select("old_shard", "shard").distinct().collect()
    changed_shards = {
        shard for old, new in shard_pairs if old != new for shard in (old, new)
    }
    changed_df = spark.createDataFrame(
        pa.table({"shard": pa.array(sorted(changed_shards), pa.int32())})
    )
    rows_to_write = _assign_slots(rows, blocks.join(changed_df, "shard"))
    rows_to_write.write.partitionBy("shard").parquet(output_dir)

    new_paths = {
        new: f"{output_dir}/shard={new}" if new in changed_shards else shard_paths[new]
        for _, new in shard_pairs
    }
    num_shards = capacities if isinstance(capacities, int) else len(capacities)
    return [new_paths.get(shard) for shard in range(num_shards)]


def read_shards(
    spark: SparkSession,
    shard_paths: Sequence[str | None],
    schema: StructType | None = None,
) -> DataFrame:
    """Read shards with ``shard`` and ``slot`` columns. Requires ``schema`` if there are no paths.

    Files that were never rewritten use the Parquet row index as the slot.
    """
    paths = [path for path in shard_paths if path]
    schema = schema or spark.read.parquet(paths[0]).schema
    schema = StructType(
        [field for field in schema if field.name.lower() not in ("shard", "slot")]
    )
    shard_by_path = {
        _strip_scheme_and_host(path).rstrip("/"): idx
        for idx, path in enumerate(shard_paths)
        if path
    }

    def read_parquet(input_paths: Sequence[str], read_schema: StructType) -> DataFrame:
        return (
            spark.read.schema(read_schema)
            .option("recursiveFileLookup", True)
            .parquet(*input_paths)
        )

    path_by_uri = {
        uri: unquote(_strip_scheme_and_host(uri))
        for uri in read_parquet(paths, schema).inputFiles()
    }
    file_paths = set(path_by_uri.values())
    file_rows = read_parquet(
        [path for path in paths if _strip_scheme_and_host(path) in file_paths], schema
    )
    dir_paths = [
        path for path in paths if _strip_scheme_and_host(path) not in file_paths
    ]
    shard_by_file = {
        uri: shard_by_path[path if path in shard_by_path else path.rpartition("/")[0]]
        for uri, path in path_by_uri.items()
    }
    return _with_shards(
        file_rows.withColumn("slot", F.col("_metadata.row_index")), shard_by_file
    ).union(
        _with_shards(
            read_parquet(dir_paths, StructType([*schema]).add("slot", "long")),
            shard_by_file,
        )
    )


def _strip_scheme_and_host(path: str) -> str:
    return re.sub(_SCHEME_AND_HOST, "", path)


def _with_shards(docs: DataFrame, shard_by_file: Mapping[str, int]) -> DataFrame:
    shard_lookup = pa.table(
        {
            "file": pa.array(map(_strip_scheme_and_host, shard_by_file), pa.string()),
            "shard": pa.array(shard_by_file.values(), pa.int32()),
        }
    )
    rows = pack_row_struct(
        docs, file=F.regexp_replace(F.input_file_name(), _SCHEME_AND_HOST, "")
    )
    joined = lookup_join(
        rows, docs.sparkSession.createDataFrame(shard_lookup), ["file"], "left"
    )
    return unpack_row_struct(joined, "shard")


def _decompose_flow(arcs: Sequence[Arc], flows: list[int]) -> list[Transfer]:
    """Decompose a flow into paths and sum them into transfers from old shards to new shards."""
    outgoing_arcs = defaultdict(deque)
    for index, arc in enumerate(arcs):
        if flows[index]:
            outgoing_arcs[arc.tail].append(index)
    transfer_sizes = defaultdict(int)
    while outgoing_arcs["source"]:
        path = [outgoing_arcs["source"][0]]
        while (node := arcs[path[-1]].head) != "sink":
            path.append(outgoing_arcs[node][0])
        path_flow = min(flows[index] for index in path)
        transfer_sizes[arcs[path[0]].head[1], arcs[path[-1]].tail[1]] += path_flow
        for index in path:
            flows[index] -= path_flow
            if not flows[index]:
                outgoing_arcs[arcs[index].tail].popleft()
    return [
        Transfer(old, new, size) for (old, new), size in sorted(transfer_sizes.items())
    ]


def _plan_blocks(
    docs: DataFrame, capacities: Capacities, get_rack: RackOf | None
) -> tuple[DataFrame, DataFrame]:
    """Return the packed rows with block keys, and each block's new ``shard`` and ``first_slot``."""
    rows = pack_row_struct(
        docs,
        old_shard=F.coalesce(F.col("shard").cast("int"), F.lit(-1)),
        text_key=F.xxhash64("text"),
        size=row_size(),
    )
    row_metadata = checkpoint(rows.drop("row"))
    shard_totals = checkpoint(
        row_metadata.groupBy("old_shard").agg(F.sum("size").alias("old_size"))
    )
    old_sizes = dict(shard_totals.collect())
    total_bytes = sum(old_sizes.values())
    if isinstance(capacities, int):
        capacities = [
            (total_bytes + shard) // capacities for shard in reversed(range(capacities))
        ]
    transfers = plan_transfers(old_sizes, capacities, get_rack)

    shard_size = F.least(F.col("old_size"), F.lit(total_bytes / len(capacities)))
    target_block_size = shard_size / BLOCKS_PER_SHARD

    def with_block_keys(df: DataFrame) -> DataFrame:
        block = F.pmod("text_key", F.ceil(F.col("old_size") / target_block_size))
        joined = lookup_join(df, shard_totals, ["old_shard"])
        return joined.withColumns({"block": block, "piece": F.lit(0).cast("long")})

    rows = with_block_keys(rows)
    row_metadata = with_block_keys(row_metadata)
    block_sizes = row_metadata.groupBy("old_shard", "old_size", "block").agg(
        F.sum("size").alias("size")
    )
    oversized_blocks = block_sizes.filter(F.col("size") > shard_size / 4).select(
        "old_shard", "block", F.ceil(F.col("size") / target_block_size).alias("pieces")
    )
    rows, row_metadata = _split_blocks(rows, row_metadata, checkpoint(oversized_blocks))

    blocks = row_metadata.groupBy(*_BLOCK_KEYS)
    blocks = _assign_blocks_to_shards(
        blocks.agg(F.sum("size").alias("size"), F.count("*").alias("rows")), transfers
    )
    first_slot = F.sum("rows").over(
        Window.partitionBy("shard").orderBy(*_BLOCK_KEYS)
    ) - F.col("rows")
    blocks = blocks.select(*_BLOCK_KEYS, "shard", first_slot.alias("first_slot"))
    return rows, checkpoint(blocks)


def _split_blocks(
    rows: DataFrame, row_metadata: DataFrame, oversized_blocks: DataFrame
) -> list[DataFrame]:
    """Split oversized blocks into ``pieces`` by salting both the rows and their metadata."""
    if oversized_blocks.isEmpty():
        return [rows, row_metadata]
    join_keys = ["old_shard", "block"]
    # Duplicate rows differ only by position, so the salt is nondeterministic. Materialise it so
    # that both outputs see the same values.
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), "pieces")
    salted_rows = stored(
        lookup_join(rows, oversized_blocks, join_keys).withColumn("piece", salt)
    )
    return [
        lookup_join(df, oversized_blocks, join_keys, "left_anti").unionByName(
            salted_rows.select(*df.columns)
        )
        for df in (rows, row_metadata)
    ]


def _assign_blocks_to_shards(
    blocks: DataFrame, transfers: Sequence[Transfer]
) -> DataFrame:
    """Add ``shard`` by assigning blocks, largest first, to the transfer with most quota left."""

    def assign_blocks(shard_blocks: pa.Table, quotas: pa.Table) -> pa.Table:
        shard_blocks = shard_blocks.sort_by(
            [("size", "descending"), ("block", "ascending"), ("piece", "ascending")]
        )
        quota_heap = sorted(
            (-quota["size"], quota["shard"]) for quota in quotas.to_pylist()
        )
        shards = []
        for size in shard_blocks["size"].to_pylist():
            neg_remaining, shard = quota_heap[0]
            heapq.heapreplace(quota_heap, (neg_remaining + size, shard))
            shards.append(shard)
        return shard_blocks.append_column("shard", pa.array(shards, pa.int32()))

    quota_schema = pa.schema(
        {"old_shard": pa.int32(), "shard": pa.int32(), "size": pa.int64()}
    )
    quotas = pa.Table.from_pylist(
        [transfer._asdict() for transfer in transfers], quota_schema
    )
    quotas = blocks.sparkSession.createDataFrame(quotas).groupBy("old_shard")
    output_schema = (
        "old_shard int, block long, piece long, size long, rows long, shard int"
    )
    return (
        blocks.groupBy("old_shard")
        .cogroup(quotas)
        .applyInArrow(assign_blocks, output_schema)
    )


def _assign_slots(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign slots to the rows in ``blocks``, numbering per block so a shard can span tasks."""
    joined = lookup_join(rows, blocks, _BLOCK_KEYS).select(
        "row", "text_key", "shard", "first_slot"
    )
    # Break ties between identical texts on the other columns so task retries keep the same order.
    tiebreaker = F.xxhash64(F.to_json(F.col("row").withField("text", F.lit(""))))
    block_window = Window.partitionBy("shard", "first_slot").orderBy(
        "text_key", tiebreaker
    )
    row_number = F.row_number().over(block_window)
    partitioned = joined.repartitionByRange("shard", "first_slot")
    return unpack_row_struct(
        partitioned.withColumn("slot", F.col("first_slot") + row_number - 1),
        "shard",
        "slot",
    )
