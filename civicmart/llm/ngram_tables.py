"""Build hash-partitioned n-gram count tables and join them with the n-grams of a corpus.

One Spark row per n-gram would shuffle about 40 bytes per word, so the data is packed into binary
columns instead. Documents are tokenised into *blocks* of a few megabytes. Each block emits one row
per hash *bucket* with its distinct n-grams and their counts, and each bucket is aggregated and
joined independently::

    documents -> blocks -> n-grams by bucket -> count table
                   |              |                 |
                   |              +------ join -----+
                   +---- join by block ----+-> one row per document

Each n-gram is shuffled once per block, regardless of its frequency. More buckets mean fewer n-grams
per row, so above roughly 100 GB the block and bucket sizes also grow, up to a configured limit.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicmart.functions.rows import sum_or_zero
from civicmart.llm.arrays import (
    factorize,
    mix64,
    lengths_to_offsets,
    run_offsets,
    slice_text_batches,
    to_list_array,
)
from civicmart.llm.words import Alphabet, tokenize_texts, decode_strings
from civicmart.session import IntSetting

MIN_BLOCK_BYTES = 8 * 1024**2
# A Python worker needs about 20 times a block's text size in memory.
MAX_BLOCK_BYTES = IntSetting("spark.civicmart.ngramBlockBytes", 64 * 1024**2)
# Blocks are sized so that each (block, bucket) row covers this much text, about 30 words.
TEXT_BYTES_PER_ROW = 200
BUCKETS_PER_BLOCK = 3
MIN_BUCKETS = 64

# Number of low bytes that are effectively random between adjacent sorted hashes in a block.
_LOW_BYTES = 5
_LENGTH_BYTES = 4
_COUNT_TABLE_SCHEMA = "table int, bucket long, keys binary, counts binary"
_LOOKUP_RESULT_SCHEMA = "block long, table int, bucket long, counts binary"


class Block(NamedTuple):
    """Word hashes for a batch of documents, with the start offset of each document."""

    hashes: np.ndarray
    offsets: np.ndarray


class Layout(NamedTuple):
    """Storage layout for n-grams: partitioned by bucket and keyed by ``key_bytes`` of their hash.

    With 8-byte keys, the bucket and key together preserve the full hash. With shorter keys, a
    lookup collides with probability n / 256**key_bytes, where n is the number of n-grams in the
    bucket (about 2**19 at the minimum block size). Collisions can only overestimate a count, and
    every lookup of the same n-gram returns the same value.
    """

    block_bytes: int
    buckets: int
    key_bytes: int

    @property
    def span(self) -> int:
        """The size of each bucket's key space."""
        return min(256**self.key_bytes, 2**64 // self.buckets + 1, 2**64 - 1)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Encode each n-gram's bucket and key as one integer: ``bucket * span + key``."""
        num_slots = self.buckets * 256**self.key_bytes
        return (
            mix64(hashes) % np.uint64(num_slots) if num_slots < 2**64 else mix64(hashes)
        )


# Returns a block's n-gram hashes, one array per count table.
NgramExtractor = Callable[[Block], Iterable[np.ndarray]]
# Takes a table index and all of the block's n-grams for that table, and returns their counts.
CountLookup = Callable[[int, np.ndarray], np.ndarray]


def choose_layout(docs: DataFrame, key_bytes: int) -> Layout:
    """Choose the block size and bucket count from the total text size of the corpus."""
    [(corpus_bytes,)] = docs.agg(sum_or_zero(F.octet_length("text"))).collect()
    target_bytes = max(
        math.isqrt(corpus_bytes * BUCKETS_PER_BLOCK * TEXT_BYTES_PER_ROW),
        MIN_BLOCK_BYTES,
    )
    block_bytes = min(target_bytes, MAX_BLOCK_BYTES.value(docs.sparkSession))
    num_buckets = max(corpus_bytes * BUCKETS_PER_BLOCK // block_bytes, MIN_BUCKETS)
    return Layout(block_bytes, num_buckets, key_bytes)


def build_word_blocks(docs: DataFrame, alphabet: Alphabet, layout: Layout) -> DataFrame:
    """Tokenise ``text`` into dictionary-encoded blocks, keeping all other columns in ``rows``."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_idx, slices in enumerate(
            _group_slices(slice_text_batches(batches), layout.block_bytes)
        ):
            packed = _pack_block(slices, alphabet)
            # The block ID hashes the content, so counts never join to a block with different rows.
            id_prefix = f"{TaskContext.get().partitionId()}/{block_idx}/".encode()
            digest = hashlib.blake2b(
                b"".join([id_prefix, *packed.values()]), digest_size=8
            ).digest()
            passthrough = pa.concat_batches(
                [batch.drop_columns("text") for batch in slices]
            )
            rows = to_list_array(passthrough.to_struct_array(), [0, len(passthrough)])
            columns = {"block": [int.from_bytes(digest, signed=True)], "rows": rows}
            yield pa.record_batch(
                columns | {field: [data] for field, data in packed.items()}
            )

    row_type = docs.drop("text").schema.simpleString()
    schema = f"block long, rows array<{row_type}>, vocabulary binary, words binary, lengths binary"
    # Both downstream consumers reuse this shuffle, so the text is tokenised only once.
    return docs.mapInArrow(encode_blocks, schema).repartition("block")


def explode_ngrams(
    blocks: DataFrame, extract_ngrams: NgramExtractor, layout: Layout
) -> DataFrame:
    """Return one row of distinct n-grams and counts per ``block``, ``table`` and ``bucket``."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                for table, ngrams in enumerate(
                    extract_ngrams(_unpack_block(batch, row_idx))
                ):
                    if len(ngrams):
                        yield _build_bucket_rows(
                            ngrams, layout, table, batch["block"][row_idx]
                        )

    return blocks.mapInArrow(explode_blocks, f"{_COUNT_TABLE_SCHEMA}, block long")


def build_count_tables(ngrams: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate exploded n-gram counts into one row per ``table`` and ``bucket``."""

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        keys, totals, _ = _sum_by_key(rows, layout)
        offsets = np.array([0, len(keys)])
        group_key = rows.select(["table", "bucket"]).slice(0, 1)
        with_keys = group_key.append_column("keys", _pack_keys(keys, offsets, layout))
        return with_keys.append_column("counts", _encode_varints(totals, offsets))

    return ngrams.groupBy("table", "bucket").applyInArrow(
        aggregate_bucket, _COUNT_TABLE_SCHEMA
    )


def join_counts(ngrams: DataFrame, tables: DataFrame, layout: Layout) -> DataFrame:
    """Left-join exploded n-grams to count tables by bucket. Unmatched n-grams get a count of 0."""

    def join_bucket(rows: pa.Table, table: pa.Table) -> pa.Table:
        lookup_keys, offsets = _unpack_keys(rows["keys"], layout)
        keys, totals, _ = _sum_by_key(table, layout)
        positions = np.searchsorted(keys, lookup_keys)
        matched = np.append(keys, ~np.uint64(0))[positions] == lookup_keys
        return _build_lookup_results(
            rows, np.append(totals, 0)[positions] * matched, offsets
        )

    by_bucket = ngrams.groupBy("table", "bucket").cogroup(
        tables.groupBy("table", "bucket")
    )
    return by_bucket.applyInArrow(join_bucket, _LOOKUP_RESULT_SCHEMA)


def join_own_counts(ngrams: DataFrame, layout: Layout) -> DataFrame:
    """Like ``join_counts``, but aggregate the counts from ``ngrams`` itself in the same pass."""

    def aggregate_and_join(rows: pa.Table) -> pa.Table:
        _, totals, (inverse, offsets) = _sum_by_key(rows, layout)
        return _build_lookup_results(rows, totals[inverse], offsets)

    return ngrams.groupBy("table", "bucket").applyInArrow(
        aggregate_and_join, _LOOKUP_RESULT_SCHEMA
    )


def summarize_per_document(
    blocks: DataFrame,
    joined_counts: DataFrame,
    layout: Layout,
    summarize: Callable[[Block, CountLookup], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
) -> DataFrame:
    """Join counts back to their blocks and add the columns from ``summarize`` to each document."""

    def summarize_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        def lookup_counts(table: int, ngrams: np.ndarray) -> np.ndarray:
            table_results = lookup_results.filter(
                lookup_results["table"].to_numpy() == table
            ).sort_by("bucket")
            counts = _decode_varints(table_results["counts"])
            slots, inverse = np.unique(layout.slots(ngrams), return_inverse=True)
            _require_same_input(len(slots) == len(counts))
            return counts[inverse]

        _require_same_input(len(block) == 1)
        rows = pa.Table.from_struct_array(block["rows"][0].values)
        for name, column in summarize(_unpack_block(block, 0), lookup_counts).items():
            rows = rows.append_column(name, pa.array(column))
        return rows

    passthrough_schema = blocks.schema["rows"].dataType.elementType
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    return (
        blocks.groupBy("block")
        .cogroup(joined_counts.groupBy("block"))
        .applyInArrow(summarize_block, output_schema)
    )


def _require_same_input(condition: bool) -> None:
    if not condition:
        raise RuntimeError(
            "The documents came out differently when read again; store them first"
        )


def _group_slices(
    slices: Iterable[pa.RecordBatch], size: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in slices:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _pack_block(
    slices: Iterable[pa.RecordBatch], alphabet: Alphabet
) -> dict[str, bytes]:
    hashes, lengths = [], []
    for batch in slices:
        words = tokenize_texts(decode_strings(batch["text"]), alphabet)
        hashes.append(words.hashes)
        lengths.append(words.counts)
    vocabulary, codes = factorize(np.concatenate(hashes))
    # Assign the smallest codes to the most frequent words to minimise the varint size.
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    int_columns = {
        "words": np.argsort(frequency_order)[codes],
        "lengths": np.concatenate(lengths),
    }
    return {"vocabulary": vocabulary[frequency_order].tobytes()} | {
        name: _encode_varints(values, np.array([0, len(values)]))[0].as_py()
        for name, values in int_columns.items()
    }


def _unpack_block(blocks: pa.RecordBatch | pa.Table, row_idx: int) -> Block:
    block = blocks.slice(row_idx, 1)
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)
    codes = _decode_varints(block["words"])
    lengths = _decode_varints(block["lengths"])
    return Block(vocabulary[codes], lengths_to_offsets(lengths))


def _build_bucket_rows(
    ngrams: np.ndarray, layout: Layout, table: int, block: pa.Scalar
) -> pa.RecordBatch:
    slots, counts = np.unique(layout.slots(ngrams), return_counts=True)
    buckets, keys = np.divmod(slots, np.uint64(layout.span))
    offsets = run_offsets(buckets)
    return pa.record_batch(
        {
            "table": np.full(len(offsets) - 1, table, np.int32),
            "bucket": buckets[offsets[:-1]].astype(np.int64),
            "keys": _pack_keys(keys, offsets, layout),
            "counts": _encode_varints(counts, offsets),
            "block": pa.repeat(block, len(offsets) - 1),
        }
    )


def _sum_by_key(rows: pa.Table, layout: Layout) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Return a bucket's sorted distinct keys, their totals, and (inverse indices, row offsets)."""
    input_keys, offsets = _unpack_keys(rows["keys"], layout)
    keys, inverse = np.unique(input_keys, return_inverse=True)
    totals = np.bincount(inverse, _decode_varints(rows["counts"])).astype(np.int64)
    return keys, totals, (inverse, offsets)


def _build_lookup_results(
    rows: pa.Table, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    key_columns = rows.select(["block", "table", "bucket"])
    return key_columns.append_column("counts", _encode_varints(counts, offsets))


def _pack_keys(keys: np.ndarray, offsets: np.ndarray, layout: Layout) -> pa.Array:
    """Losslessly encode rows of sorted keys as binary. Every row must be non-empty.

    For keys wider than ``_LOW_BYTES``, a row stores the key count, the raw low bytes and the
    delta-encoded high bytes. Most deltas fit in one byte, so a full hash takes about six bytes.
    """
    if layout.key_bytes <= _LOW_BYTES:
        return _pack_fixed(keys, offsets, layout.key_bytes)
    high = (keys >> np.uint64(8 * _LOW_BYTES)).astype(np.int32)
    deltas = np.diff(high, prepend=np.int32(0))
    deltas[offsets[:-1]] = high[offsets[:-1]]
    lengths = _pack_fixed(np.diff(offsets), np.arange(len(offsets)), _LENGTH_BYTES)
    low = _pack_fixed(keys, offsets, _LOW_BYTES)
    return pc.binary_join_element_wise(
        lengths, low, _encode_varints(deltas, offsets), b""
    )


def _unpack_keys(
    column: pa.ChunkedArray, layout: Layout
) -> tuple[np.ndarray, np.ndarray]:
    data, starts = _from_binary(column)
    if layout.key_bytes <= _LOW_BYTES:
        return _unpack_fixed(data, layout.key_bytes), starts // layout.key_bytes
    headers = data[starts[:-1, None] + np.arange(_LENGTH_BYTES)]
    lengths = _unpack_fixed(headers, _LENGTH_BYTES).astype(np.int64)
    low_starts = starts[:-1] + _LENGTH_BYTES
    section_ends = np.column_stack(
        [low_starts, low_starts + lengths * _LOW_BYTES, starts[1:]]
    )
    section_ids = np.repeat(
        np.tile(np.int8([0, 1, 2]), len(section_ends)),
        np.diff(section_ends.ravel(), prepend=0),
    )
    low = data[section_ids == 1]
    deltas = data[section_ids == 2]

    offsets = lengths_to_offsets(lengths)
    prefix_sums = lengths_to_offsets(_decode_varints(pa.array([deltas.tobytes()])))
    high = (prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], lengths)).astype(
        np.uint64
    )
    return high << np.uint64(8 * _LOW_BYTES) | _unpack_fixed(low, _LOW_BYTES), offsets


def _pack_fixed(values: np.ndarray, offsets: np.ndarray, width: int) -> pa.Array:
    low_bytes = (
        values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width]
    )
    return _to_binary(low_bytes.ravel(), offsets * width)


def _unpack_fixed(data: np.ndarray, width: int) -> np.ndarray:
    padded = np.zeros((data.size // width, 8), np.uint8)
    padded[:, :width] = data.reshape(-1, width)
    return padded.view("<u8").ravel()


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode rows of non-negative integers: 7 data bits and a continuation bit per byte."""
    widths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        data[positions] = values & 127
        pending = np.flatnonzero(values > 127)
        data[positions[pending]] |= 128
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return _to_binary(data, starts[offsets])


def _decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data, _ = _from_binary(column)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    while len(pending):
        positions[pending] -= 1
        values[pending] = values[pending] << 7 | data[positions[pending]] & 127
        pending = pending[data[positions[pending] - 1] > 127]
    return values


def _to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    rows = column.to_numpy(zero_copy_only=False)
    return np.frombuffer(b"".join(rows), np.uint8), lengths_to_offsets(
        list(map(len, rows))
    )
