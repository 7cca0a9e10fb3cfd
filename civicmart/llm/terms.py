"""Extraction of terms (whole words and word prefixes) and selection of label-associated terms."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from civicmart.llm import arrays
from civicmart.llm.words import (
    TokenizedTexts,
    chain,
    letters,
    tokenize_texts,
    decode_strings,
)
from civicmart.session import stored

STEM_LENGTHS = range(3, 9)
# Minimum log-likelihood ratio for a term to be considered associated with the label.
MIN_EVIDENCE = 9.0
# Bytes of text over which term counts are pre-aggregated before the shuffle.
COUNTED_BYTES = 2 * 1024**2


class TermCounts(NamedTuple):
    """Sparse COO matrix: text ``rows`` has ``counts`` distinct words matching term ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


def hash_terms(entries: Iterable[str]) -> np.ndarray:
    """Hash lexicon entries: whole words, or prefixes of three to eight letters followed by ``*``."""
    entries = list(entries)
    words = tokenize_texts(entries, letters)
    is_stem = np.array([entry.endswith("*") for entry in entries], bool)
    if (words.counts != 1).any() or not set((words.ends - words.starts)[is_stem]) <= {
        *STEM_LENGTHS
    }:
        raise ValueError(f"Each entry must be one word or stem: {entries}")
    return np.where(is_stem, ~words.hashes, words.hashes)


def extract_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms of each text's distinct words, and each term's source word index."""
    keys = chain(arrays.owners(words.offsets).view(np.uint64), words.hashes)
    order = np.argsort(keys)
    selected = np.sort(order[arrays.run_offsets(keys[order])[:-1]])
    terms = [words.hashes[selected]]
    word_indices = [selected]
    lengths = words.ends - words.starts
    for length in STEM_LENGTHS:
        selected = selected[lengths[selected] >= length]
        terms.append(~words.beginnings(selected, length))
        word_indices.append(selected)
    return np.concatenate(terms), np.concatenate(word_indices)


def find_terms(
    words: TokenizedTexts, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match each text's distinct words to ``vocabulary``; return text, word and term indices."""
    terms, word_indices = extract_terms(words)
    columns = arrays.index_in(terms, vocabulary)
    matches = np.flatnonzero(columns >= 0)
    word_indices = word_indices[matches]
    return (
        np.searchsorted(words.offsets, word_indices, side="right") - 1,
        word_indices,
        columns[matches],
    )


def count_terms(rows: np.ndarray, columns: np.ndarray) -> TermCounts:
    """Count the matches from ``find_terms`` by text and term."""
    packed_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
    return TermCounts(packed_keys >> 32, packed_keys & (2**32 - 1), counts)


def select_top_terms(examples: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``limit`` terms for label 1 and their precision.

    Terms are sorted by descending log-likelihood ratio. ``examples`` must have ``text``,
    ``target`` (the probability of label 1) and a sampling ``weight``.
    """

    def preaggregate_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches, COUNTED_BYTES):
            words = tokenize_texts(decode_strings(batch["text"]), letters)
            terms, word_indices = extract_terms(words)
            terms, term_indices = arrays.factorize(terms)
            rows = arrays.owners(words.offsets)[word_indices]
            sums = {
                name: np.bincount(term_indices, batch[name].to_numpy()[rows]).astype(
                    np.float64
                )
                for name in measures
            }
            yield pa.record_batch({"term": terms.view(np.int64), **sums})

    measures = {
        "hits": "target",
        "misses": "1 - target",
        "weighted_hits": "weight * target",
        "weighted": "weight",
    }
    inputs = examples.selectExpr(
        "text", *(f"double({sql}) {name}" for name, sql in measures.items())
    )
    partial_sums = inputs.mapInArrow(
        preaggregate_terms,
        "term long, " + ", ".join(f"{name} double" for name in measures),
    )
    totals = partial_sums.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    observation = Observation()
    totals = totals.observe(
        observation, F.sum("hits").alias("hits"), F.sum("misses").alias("misses")
    )
    precision = F.round(F.col("weighted_hits") / F.col("weighted"), 6).alias(
        "precision"
    )
    candidates = stored(
        totals.select("term", "hits", "misses", precision).filter("precision >= 0.5")
    )
    hits, misses = (observation.get[name] or 0 for name in ("hits", "misses"))
    base_rate = (hits + 1) / (hits + misses + 2)

    hit_rate = F.col("hits") / (F.col("hits") + F.col("misses"))
    miss_llr = F.coalesce(
        F.col("misses") * F.log((1 - hit_rate) / (1 - base_rate)), F.lit(0.0)
    )
    llr = F.round(F.col("hits") * F.log(hit_rate / base_rate) + miss_llr, 6)
    significant_terms = candidates.filter(
        (hit_rate > base_rate) & (llr >= MIN_EVIDENCE)
    )
    top_terms = significant_terms.orderBy(llr.desc(), "term").limit(limit).toArrow()
    return (
        top_terms["term"].to_numpy().view(np.uint64),
        top_terms["precision"].to_numpy(),
    )
