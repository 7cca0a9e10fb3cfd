"""N-gram language model scoring with Stupid Backoff (Brants et al., EMNLP 2007).

A word's score is the relative frequency of the longest known n-gram ending in that word,
multiplied by ``BACKOFF`` for each context word dropped. An out-of-vocabulary word scores
``BACKOFF / (words in the model + 1)``. Contexts do not cross document boundaries.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Every
input row produces one output row, even with null ids or duplicate rows; other columns are ignored.
Text that is null or has no words gets ``n_words`` 0, ``log10_score`` 0 and a null ``perplexity``.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm import ngram_tables
from civicmart.llm.arrays import owners, concat_ranges
from civicmart.llm.ngram_tables import Block, CountLookup, Layout
from civicmart.llm.words import alphanumerics, chain, ngram_hashes

BACKOFF = 0.4
# Every count affects a score, so key n-grams by their full 64-bit hash to minimise collisions.
KEY_BYTES = 8


class BackoffModel(NamedTuple):
    """N-gram count tables for n = 0 to ``order``. Persist ``tables`` for repeated scoring."""

    tables: DataFrame
    layout: Layout
    order: int


def fit_backoff(corpus: DataFrame, order: int = 3) -> BackoffModel:
    """Count all n-grams in the corpus, without pruning. An empty corpus has an empty vocabulary."""
    layout = ngram_tables.choose_layout(corpus, KEY_BYTES)
    _, ngrams = _explode_documents(corpus, layout, order)
    return BackoffModel(ngram_tables.build_count_tables(ngrams, layout), layout, order)


def score_documents(docs: DataFrame, model: BackoffModel) -> DataFrame:
    """Score each document with a fitted model.

    Returns ``doc_id``, ``n_words``, ``n_backoffs``, ``log10_score`` and ``perplexity``.
    """
    blocks, ngrams = _explode_documents(docs, model.layout, model.order)
    joined = ngram_tables.join_counts(ngrams, model.tables, model.layout)
    return _aggregate_document_scores(
        blocks, joined, model.layout, model.order, leave_out=False
    )


def score_against_rest(docs: DataFrame, order: int = 3) -> DataFrame:
    """Compute leave-one-out scores, with the same output columns as ``score_documents``.

    A document's own n-grams are subtracted from the counts; otherwise they would all match and it
    would never back off. Its duplicates still count, so repeated text scores high.
    """
    layout = ngram_tables.choose_layout(docs, KEY_BYTES)
    blocks, ngrams = _explode_documents(docs, layout, order)
    joined = ngram_tables.join_own_counts(ngrams, layout)
    return _aggregate_document_scores(blocks, joined, layout, order, leave_out=True)


def _explode_documents(
    docs: DataFrame, layout: Layout, order: int
) -> tuple[DataFrame, DataFrame]:
    if order < 1:
        raise ValueError(f"The order of a model is at least 1, not {order}")
    blocks = ngram_tables.build_word_blocks(
        docs.select("doc_id", "text"), alphanumerics, layout
    )
    return blocks, ngram_tables.explode_ngrams(
        blocks,
        lambda block: (ngrams for ngrams, _ in _iter_ngrams(block, order)),
        layout,
    )


def _aggregate_document_scores(
    blocks: DataFrame, joined: DataFrame, layout: Layout, order: int, leave_out: bool
) -> DataFrame:
    score_fn = partial(_score_block, order=order, leave_out=leave_out)
    schema = "n_words long, n_backoffs long, log10_score double"
    scores = ngram_tables.summarize_per_document(
        blocks, joined, layout, score_fn, schema
    )
    return scores.withColumn(
        "perplexity", F.expr("pow(10, -try_divide(log10_score, n_words))")
    )


def _iter_ngrams(block: Block, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and offsets for each n. One 0-gram per word provides the total word count."""
    yield np.zeros_like(block.hashes), block.offsets
    for n in range(1, order + 1):
        yield ngram_hashes(block.hashes, block.offsets, n)


def _score_block(
    block: Block, lookup_counts: CountLookup, order: int, leave_out: bool
) -> dict[str, np.ndarray]:
    doc_idx = owners(block.offsets)
    lengths = np.diff(block.offsets)
    # Count of the (n-1)-gram ending at each word.
    prev_counts = np.zeros(len(doc_idx), np.int64)
    frequency = np.ones(len(doc_idx))
    backoffs = np.zeros(len(doc_idx), np.int16)
    for n, (ngrams, offsets) in enumerate(_iter_ngrams(block, order)):
        last_word_idx = concat_ranges(
            block.offsets[:-1] + max(n - 1, 0), np.diff(offsets)
        )
        counts = lookup_counts(n, ngrams)
        if leave_out:
            counts -= _count_occurrences(
                chain(doc_idx[last_word_idx].view(np.uint64), ngrams)
            )
        if n == 0:
            frequency /= counts + 1
        else:
            context_counts = prev_counts[last_word_idx - (n > 1)]
            # Only a hash collision can make an n-gram more frequent than its context.
            np.minimum(counts, context_counts, out=counts)
            matched_idx = last_word_idx[counts > 0]
            frequency[matched_idx] = counts[counts > 0] / context_counts[counts > 0]
            backoffs[last_word_idx] += 1
            backoffs[matched_idx] = 0
        prev_counts[last_word_idx] = counts

    log10_scores = np.log10(frequency) + backoffs * np.log10(BACKOFF)
    return {
        "n_words": lengths,
        "n_backoffs": np.bincount(doc_idx, backoffs, len(lengths)).astype(np.int64),
        "log10_score": np.bincount(doc_idx, log10_scores, len(lengths)).astype(
            np.float64
        ),
    }


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
