"""Detect short benchmark items inside long documents, using only built-in Spark functions.

The *containment* of an item in a document is the fraction of the item's distinct word shingles
found in the document. Fixed-length MinHash signatures cannot detect it, because a contained item's
Jaccard similarity decreases as the document grows. Documents and items are therefore partitioned by
size, and the signature length for each pair of partitions is derived from its size bounds (based on
Zhu et al., "LSH Ensemble", VLDB 2016). Signatures are bottom-k MinHashes, and any shared value
produces a candidate pair. Candidates are verified on the shingles, so there are no false positives.

Words are lowercased runs of Unicode letters, marks and digits. A text that is null or shorter than
one shingle has no shingles: such items match nothing, and such documents are considered clean.
Matching is based on text, so ids may be null or duplicated.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.documents import pack_row_struct, row_key, unpack_row_struct
from civicmart.operators.skew import lookup_join
from civicmart.session import checkpoint

# Maximum ratio between any two sizes in the same size partition.
PARTITION_RATIO = 1.25


class ContainmentRule(NamedTuple):
    """Thresholds for detecting a leaked benchmark item.

    A document leaks an item if it contains at least ``percent`` percent of the item's shingles,
    each ``words`` words long. ``miss_rate`` bounds the false negative probability of the signature
    filter; 0 guarantees full recall.
    """

    percent: int = 80
    words: int = 5
    miss_rate: float = 1e-6


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return one row per distinct pair of document and leaked item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    ``containment``. The result is empty if either input is empty.
    """
    return _match_leaks(docs, benchmark, rule).select(
        "doc_id",
        "item_id",
        "item_shingles",
        "shared_shingles",
        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"),
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the rows that leak no benchmark item, preserving all columns and duplicate rows."""
    contaminated_keys = checkpoint(
        _match_leaks(docs, benchmark, rule).select("row_key").distinct()
    )
    return unpack_row_struct(
        lookup_join(
            pack_row_struct(docs, row_key=row_key()),
            contaminated_keys,
            ["row_key"],
            "left_anti",
        )
    )


def _match_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    if not (0 < rule.percent <= 100 and rule.words > 0 and 0 <= rule.miss_rate < 1):
        raise ValueError(f"Not a valid rule: {rule}")
    docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    items = _prepare_benchmark_items(benchmark, rule)
    candidates = checkpoint(_find_candidate_pairs(docs, items, rule))

    candidate_docs = lookup_join(
        docs, checkpoint(candidates.select("row_key").distinct()), ["row_key"]
    )
    doc_shingles = candidate_docs.select(
        "doc_id",
        "row_key",
        F.explode_outer(_shingles(rule.words, _join_words)).alias("shingle"),
    )
    item_shingles = items.withColumn("shingle", F.explode("shingles")).drop("shingles")
    matches_by_pair = lookup_join(doc_shingles, item_shingles, ["shingle"]).groupBy(
        "row_key", "item_key", "doc_id", "item_id", "item_shingles", "needed"
    )
    overlaps = matches_by_pair.agg(F.count_distinct("shingle").alias("shared_shingles"))
    return overlaps.filter("shared_shingles >= needed").join(
        candidates, ["row_key", "item_key"]
    )


def _prepare_benchmark_items(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Deduplicate items and add their ``shingles`` and minimum overlap for a leak (``needed``)."""
    items = benchmark.select("item_id", "text").distinct()
    items = items.select(
        "item_id",
        F.xxhash64("item_id", "text").alias("item_key"),
        _shingles(rule.words, _join_words).alias("shingles"),
    )
    with_sizes = checkpoint(items).withColumn(
        "item_shingles", F.size("shingles").cast("long")
    )
    min_overlap = F.expr(f"(item_shingles * {rule.percent} + 99) div 100")
    return with_sizes.filter("item_shingles > 0").withColumn("needed", min_overlap)


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return the (``row_key``, ``item_key``) pairs whose signatures share a value.

    An item's signature omits fewer than ``needed`` hashes, so it always contains the smallest hash
    shared with a leaking document. A document signature of length ``depth`` times the document's
    size misses that hash with probability at most (1 - depth) ** needed.
    """
    min_overlap = F.ceil(
        _partition_bound(F.col("item_shingles"), F.floor) * rule.percent / 100
    )
    item_hashes = F.transform(
        "shingles",
        lambda text: F.xxhash64(*(F.split(text, " ")[i] for i in range(rule.words))),
    )
    index = items.select(
        "item_key",
        "needed",
        (1 - F.pow(F.lit(rule.miss_rate), 1 / min_overlap)).alias("depth"),
        F.explode(_bottom_k(item_hashes, F.expr("item_shingles - needed + 1"))).alias(
            "minhash"
        ),
    )
    [(max_depth,)] = index.agg(F.coalesce(F.max("depth"), F.lit(0.0))).collect()

    doc_hashes = docs.select(
        "row_key", _shingles(rule.words, F.xxhash64).alias("hashes")
    )
    with_bounds = doc_hashes.withColumn(
        "bound", _partition_bound(F.size("hashes"), F.ceil)
    )
    signature = _bottom_k(F.col("hashes"), F.ceil(F.col("bound") * max_depth))
    probes = with_bounds.select(
        "row_key", "bound", F.posexplode_outer(signature).alias("k", "minhash")
    )
    matches = lookup_join(probes, index, ["minhash"]).filter(
        "k < bound * depth and bound >= needed"
    )
    return matches.select("row_key", "item_key").distinct()


def _partition_bound(size: Column, round_fn: Callable[[Column], Column]) -> Column:
    """Return the lower (``F.floor``) or upper (``F.ceil``) bound of the partition for ``size``."""
    partition = round_fn(F.log(PARTITION_RATIO, F.greatest(size, F.lit(1))))
    return F.pow(F.lit(PARTITION_RATIO), partition)


def _bottom_k(hashes: Column, k: Column) -> Column:
    return F.slice(F.sort_array(hashes), 1, k.cast("int"))


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _shingles(length: int, encode: Callable[..., Column]) -> Column:
    """Return the distinct shingles of ``text``, encoded by ``encode``; null if there are none."""

    def shingle_words(words: Column) -> Column:
        def build_shingle(first_word: Column, index: Column) -> Column:
            return encode(
                first_word,
                *(F.get(words, index + offset) for offset in range(1, length)),
            )

        shingles = F.transform(
            F.slice(words, 1, F.size(words) - length + 1), build_shingle
        )
        return F.when(F.size(words) >= length, F.array_distinct(shingles))

    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    # Bind the words to a lambda argument so the text is tokenised once, not once per shingle.
    return F.transform(F.array(words), shingle_words)[0]
