"""Word shingle sets, prefix filters and tiled comparison for a Jaccard similarity join.

Two sets with a Jaccard similarity of at least t share a shingle among the first
``size - ceil(t * size) + 1`` of each, under any global ordering. Each ordering therefore gives a
prefix filter with no false negatives, and a candidate pair must pass all of them (Rong et al.,
"Efficient and scalable processing of string similarity join", TKDE 2013).
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civicmart.llm import ngram_tables
from civicmart.llm.arrays import (
    distinct,
    from_list_array,
    index_in,
    mix64,
    lengths_to_offsets,
    owners,
)
from civicmart.llm.ngram_tables import Block, CountLookup
from civicmart.llm.words import chain, ngram_hashes, non_blanks

# Shingle counts are only used for ordering and pruning, so overcounting does not affect results.
KEY_BYTES = 4
# Maximum number of entries per matrix in a single multiplication within a tile.
MAX_MATRIX_ENTRIES = 2**21


class SimilarityConfig(NamedTuple):
    """Match criteria: a Jaccard similarity of at least ``percent`` on ``words``-word shingles.

    ``orders`` is the number of prefix filters. It affects performance only, not the result.
    """

    percent: int = 80
    words: int = 5
    orders: int = 3


def build_shingle_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with the shingle set profile used by the similarity join.

    Every row gets ``n_shingles`` and the digest ``set_key``, which is null for an empty set. A set
    can only match another if enough of its shingles occur outside its exact duplicates. Only such
    sets get ``shingles`` (the shared shingles), ``prefixes`` (one per ordering) and ``reach`` (the
    number of shingles remaining from each position of the first prefix). ``rarity`` is the mean
    inverse shingle frequency, which is lowest for the text that near-duplicates derive from.
    """
    if not (
        0 < similarity.percent <= 100 and similarity.words > 0 and similarity.orders > 0
    ):
        raise ValueError(f"Not a valid similarity: {similarity}")

    def extract_count_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
        sets = _build_shingle_sets(block, similarity.words)
        return np.concatenate(sets), _split_digests(map(_digest, sets))

    layout = ngram_tables.choose_layout(docs, KEY_BYTES)
    blocks = ngram_tables.build_word_blocks(docs, non_blanks, layout)
    shingles = ngram_tables.explode_ngrams(blocks, extract_count_keys, layout)
    return ngram_tables.summarize_per_document(
        blocks,
        ngram_tables.join_own_counts(shingles, layout),
        layout,
        partial(_profile_block, similarity=similarity),
        "n_shingles long, set_key binary, rarity double, "
        "shingles array<long>, prefixes array<array<long>>, reach array<long>",
    )


def find_similar_pairs_in_tile(
    left: pa.StructArray, right: pa.StructArray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the matching ``node`` pairs of two bounded groups of sets, with their similarity."""
    left_nodes = left.field("node").to_numpy()
    right_nodes = right.field("node").to_numpy()
    left_sizes = left.field("size").to_numpy()
    right_sizes = right.field("size").to_numpy()
    smaller = np.minimum.outer(left_sizes, right_sizes)
    larger = np.maximum.outer(left_sizes, right_sizes)
    pair_filter = (
        np.less
        if np.array_equal(np.sort(left_nodes), np.sort(right_nodes))
        else np.not_equal
    )
    is_candidate = pair_filter.outer(left_nodes, right_nodes) & (
        100 * smaller >= similarity.percent * larger
    )
    for order in range(similarity.orders):
        prefixes = (
            pc.list_element(side.field("prefixes"), order) for side in (left, right)
        )
        is_candidate &= _intersection_sizes(*prefixes, is_candidate) > 0

    intersection = _intersection_sizes(
        left.field("shingles"), right.field("shingles"), is_candidate
    )
    union = smaller + larger - intersection
    matches = np.nonzero(
        is_candidate & (100 * intersection >= similarity.percent * union)
    )
    return (
        left_nodes[matches[0]],
        right_nodes[matches[1]],
        intersection[matches] / union[matches],
    )


def _intersection_sizes(
    left: pa.ListArray, right: pa.ListArray, mask: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes. Only the entries selected by ``mask`` are reliable."""
    overlaps = np.zeros(mask.shape, np.int64)
    indices = np.flatnonzero(mask.any(axis=1)), np.flatnonzero(mask.any(axis=0))
    if mask.any():
        sides = [
            from_list_array(side.take(rows))
            for side, rows in zip((left, right), indices)
        ]
        common = np.intersect1d(
            *(distinct(values) for values, _ in sides), assume_unique=True
        )
        chunk_size = max(MAX_MATRIX_ENTRIES // max(map(len, indices)), 1)
        for left_matrix, right_matrix in zip(
            *(_incidence_matrices(*side, common, chunk_size) for side in sides)
        ):
            overlaps[np.ix_(*indices)] += (left_matrix @ right_matrix.T).astype(
                np.int64
            )
    return overlaps


def _incidence_matrices(
    values: np.ndarray, offsets: np.ndarray, common: np.ndarray, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix (lists x ``common`` values), ``chunk_size`` columns at a time."""
    rows = owners(offsets)
    columns = index_in(values, common)
    for start in range(0, len(common), chunk_size):
        width = min(chunk_size, len(common) - start)
        in_chunk = (columns >= start) & (columns < start + width)
        matrix = np.zeros((len(offsets) - 1, width), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        yield matrix


def _build_shingle_sets(block: Block, shingle_size: int) -> list[np.ndarray]:
    shingles, offsets = ngram_hashes(block.hashes, block.offsets, shingle_size)
    sets = [distinct(shingles[start:end]) for start, end in zip(offsets, offsets[1:])]
    lengths = np.diff(block.offsets)
    for short_row in np.flatnonzero((lengths > 0) & (lengths < shingle_size)):
        word_hashes = block.hashes[
            block.offsets[short_row] : block.offsets[short_row + 1]
        ]
        sets[short_row] = reduce(chain, word_hashes.reshape(-1, 1))
    return sets


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def _split_digests(digests: Iterable[bytes]) -> np.ndarray:
    """Split each digest into two count keys, since collisions must not inflate a set's count."""
    return np.frombuffer(b"".join(digests), np.uint64)


def _profile_block(
    block: Block, lookup_counts: CountLookup, similarity: SimilarityConfig
) -> dict:
    sets = _build_shingle_sets(block, similarity.words)
    digests = [_digest(shingles) for shingles in sets]
    offsets = lengths_to_offsets([len(shingles) for shingles in sets])
    sizes = np.diff(offsets)
    frequency = lookup_counts(0, np.concatenate(sets))
    set_counts = lookup_counts(1, _split_digests(digests)).reshape(-1, 2).min(axis=1)
    is_shared = frequency > np.repeat(set_counts, sizes)
    min_overlap = np.maximum(-(-similarity.percent * sizes // 100), 1)

    rarity, shared_shingles, prefixes, suffix_lengths = (
        [None] * len(sets) for _ in range(4)
    )
    for row in np.flatnonzero(
        np.diff(lengths_to_offsets(is_shared)[offsets]) >= min_overlap
    ):
        span = slice(offsets[row], offsets[row + 1])
        shared_hashes, shared_frequency = (
            sets[row][is_shared[span]],
            frequency[span][is_shared[span]],
        )
        # Shingles unique to this set cannot be in an intersection, so they shorten every prefix.
        prefix_length = len(shared_hashes) - min_overlap[row] + 1
        # Break ties with a tiny digest-based term so that all lists agree on the most central set.
        tiebreaker = int.from_bytes(digests[row][:4]) / 2**52
        rarity[row] = math.fsum(1 / frequency[span]) / sizes[row] * (1 + tiebreaker)
        shared_shingles[row] = shared_hashes.view(np.int64)
        prefixes[row] = [
            shared_shingles[row][
                _sort_shingles(order, shared_hashes, shared_frequency)[:prefix_length]
            ]
            for order in range(similarity.orders)
        ]
        suffix_lengths[row] = len(shared_hashes) - np.arange(prefix_length)

    list_type = pa.list_(pa.int64())
    return {
        "n_shingles": sizes,
        "set_key": pa.array(digests, pa.binary(), mask=sizes == 0),
        "rarity": pa.array(rarity, pa.float64()),
        "shingles": pa.array(shared_shingles, list_type),
        "prefixes": pa.array(prefixes, pa.list_(list_type)),
        "reach": pa.array(suffix_lengths, list_type),
    }


def _sort_shingles(
    order: int, shingles: np.ndarray, frequency: np.ndarray
) -> np.ndarray:
    """Return the indices that sort the shingles under the given ordering.

    Order 0 is rarest first. Later orders sort by hash within increasingly coarse frequency buckets.
    """
    buckets = np.floor(np.log2(frequency) / (2 * order)) if order else frequency
    return np.lexsort((mix64(shingles + np.uint64(order)), buckets))
