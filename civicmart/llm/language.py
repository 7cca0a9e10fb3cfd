"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a run of Unicode letters and marks. Its features are the word itself, its affixes, its
character n-grams, and the languages whose common-word lexicon contains it. Learned transition
scores link adjacent labels, so a text may switch language at any word.

Labels are only available at document level. The CRF is therefore trained on passages of labelled
documents concatenated in random order, which produces synthetic code-switched text with a label for
each word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm import arrays
from civicmart.llm.crf import chain_positions, forward_backward
from civicmart.llm.documents import sample_per_class, with_texts
from civicmart.llm.optimize import minimize
from civicmart.llm.words import (
    TokenizedTexts,
    chain,
    letters,
    tokenize_texts,
    decode_strings,
)

UNDETERMINED = "und"
FEATURE_BITS = 18
NGRAM_LENGTH = 3
AFFIX_LENGTH = 4
LEXICON_WORDS = 200
PASSAGES_PER_SEQUENCE = 4
REGULARIZATION = 1.0
# Approximate variance of a word's label under a fitted model. Only used to speed up convergence.
DOUBT = 0.03
# Use large slices because features are computed once per distinct word in a slice.
SLICE_BYTES = 512 * 1024

_PASSAGE_PATTERN = r"(?s).{1,120}(?:\s|$)|.{1,120}"
_SPAN_SCHEMA = "struct<lang: string, start: long, end: long>"


class Lexicon(NamedTuple):
    """Hashes of common words, each with a code for the set of languages it is common in."""

    words: np.ndarray
    codes: np.ndarray


class LanguageModel(NamedTuple):
    """Fitted CRF. ``weights`` has one row per language and one column per feature hash."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray


def fit_languages(docs: DataFrame, sample_size: int = 1000) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring nulls and duplicate texts.

    Samples up to ``sample_size`` texts per language, then up to the same number of passages (about
    120 characters each) from across those texts. Only these passages are collected to the driver.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    text_keys = labelled.select("lang", F.xxhash64("text").alias("text_key")).distinct()
    texts = with_texts(sample_per_class(text_keys, "lang", sample_size), labelled)
    passage_col = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0))
    passages = texts.select("lang", passage_col.alias("text")).filter(
        F.col("text").rlike(r"\p{L}")
    )
    passages = passages.distinct().withColumn("text_key", F.xxhash64("lang", "text"))
    sample = (
        sample_per_class(passages, "lang", sample_size).toArrow().sort_by("text_key")
    )
    return _train(decode_strings(sample["text"]), sample["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each input row.

    ``lang_pred`` is the language with the largest expected share of the words, with ties broken
    alphabetically, and ``score`` is that share. ``spans`` lists the single-language segments as
    zero-based, end-exclusive code point offsets. Texts that are null or contain no letters get
    ``und`` with score 0, as do all texts if the model has no languages. Predictions depend only on
    the text; ids may be null or duplicated.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches, SLICE_BYTES):
            words = tokenize_texts(decode_strings(batch["text"]), letters)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_predict_languages(words, model)}
            )

    is_classifiable = F.col("text").rlike(r"\p{L}") & F.lit(bool(model.languages))
    texts = docs.select("doc_id", F.when(is_classifiable, F.col("text")).alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, lang_pred string, score double, spans array<{_SPAN_SCHEMA}>"
    return texts.mapInArrow(predict_batches, schema)


class _Features(NamedTuple):
    """Feature ``ids`` of the distinct words, and a mapping from each token to its distinct word."""

    ids: np.ndarray
    owners: np.ndarray
    word_types: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score for each language and word."""
        type_scores = [np.bincount(self.owners, row.take(self.ids)) for row in weights]
        return np.array(type_scores, np.float64).take(self.word_types, axis=1)


def _extract_features(words: TokenizedTexts, lexicon: Lexicon) -> _Features:
    vocab, word_types = arrays.factorize(words.hashes)
    token_idx = np.empty(len(vocab), np.int64)
    token_idx[word_types] = np.arange(len(word_types))
    starts = words.starts[token_idx]
    ends = words.ends[token_idx]
    vocab_ids = np.arange(len(vocab))
    codes = words.codes.astype(np.uint64)

    lexicon_codes = np.append(lexicon.codes, np.uint64(0))[
        arrays.index_in(vocab, lexicon.words)
    ]
    feature_groups = [(vocab, vocab_ids), (lexicon_codes, vocab_ids)]
    prefix = suffix = np.zeros_like(vocab)
    for length in range(AFFIX_LENGTH):
        prefix = chain(prefix, codes[np.minimum(starts + length, ends)])
        suffix = chain(suffix, codes[np.maximum(ends - 1 - length, starts - 1)])
        feature_groups += [(prefix, vocab_ids), (suffix, vocab_ids)]
    positions, word_ids = arrays.concat_ranges(starts, ends - starts), np.repeat(
        vocab_ids, ends - starts
    )
    ngrams = np.zeros(len(positions), np.uint64)
    for _ in range(NGRAM_LENGTH):
        in_word = np.flatnonzero(codes[positions])
        positions, word_ids = positions[in_word], word_ids[in_word]
        ngrams = ngrams[in_word] << np.uint64(21) | codes[positions]
        feature_groups.append((ngrams, word_ids))
        positions = positions + 1

    # Multiply-shift hashing, with a separate multiplier for each feature group.
    factors = arrays.mix64(
        np.arange(1, len(feature_groups) + 1, dtype=np.uint64)
    ) | np.uint64(1)
    hashed = np.concatenate(
        [~values * factor for (values, _), factor in zip(feature_groups, factors)]
    )
    feature_ids = (hashed >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    return _Features(
        feature_ids,
        np.concatenate([word_ids for _, word_ids in feature_groups]),
        word_types,
    )


def _build_lexicon(hashes: np.ndarray, labels: np.ndarray) -> Lexicon:
    codes: dict[int, int] = {}
    for label in np.unique(labels).tolist():
        words, counts = np.unique(hashes[labels == label], return_counts=True)
        most_common = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        for word in words[most_common[counts[most_common] > 1]].tolist():
            codes[word] = (codes.get(word, 0) * 1_000_003 + label + 1) % 2**64
    return Lexicon(
        np.fromiter(codes, np.uint64), np.fromiter(codes.values(), np.uint64)
    )


def _train(passages: list[str], passage_langs: list[str]) -> LanguageModel:
    """Maximise the L2-regularised conditional likelihood of the concatenated passages."""
    languages = sorted(set(passage_langs))
    num_states = len(languages) + 1
    words = tokenize_texts(passages, letters)
    labels = np.repeat(
        np.array([languages.index(lang) for lang in passage_langs], int), words.counts
    )
    lexicon = _build_lexicon(words.hashes, labels)
    weights = np.zeros((len(languages), 2**FEATURE_BITS), np.float32)
    if not len(labels):
        return LanguageModel([], lexicon, weights[:0], np.zeros((1, 1)))

    features = _extract_features(words, lexicon)
    active_ids, dense_ids = np.unique(features.ids, return_inverse=True)
    features = features._replace(ids=dense_ids)
    offsets = np.append(words.offsets[:-1:PASSAGES_PER_SEQUENCE], len(labels))
    state_path = np.full(len(labels) + len(offsets), num_states - 1)
    state_path[chain_positions(offsets)[0]] = labels
    transition_counts = np.bincount(
        state_path[:-1] * num_states + state_path[1:], minlength=num_states**2
    )
    one_hot_labels = labels == np.arange(len(languages))[:, None]

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[: num_states**2].reshape(num_states, -1), params[
            num_states**2 :
        ].reshape(-1, len(active_ids))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, emissions = unpack_params(params)
        scores = features.scores(emissions)
        posterior = forward_backward(scores, offsets, transitions)
        loss = (
            posterior.log_partition
            - scores[one_hot_labels].sum()
            - transitions.ravel() @ transition_counts
        )
        gradients = [posterior.transitions.ravel() - transition_counts] + [
            np.bincount(
                dense_ids,
                np.bincount(features.word_types, errors).take(features.owners),
            )
            for errors in posterior.marginals - one_hot_labels
        ]
        return (
            loss + REGULARIZATION / 2 * params @ params,
            np.concatenate(gradients) + REGULARIZATION * params,
        )

    feature_counts = np.bincount(
        dense_ids, np.bincount(features.word_types)[features.owners]
    )
    curvature = REGULARIZATION + DOUBT * np.tile(feature_counts, len(languages))
    curvature = np.concatenate(
        [REGULARIZATION + np.minimum(transition_counts, len(passages)), curvature]
    )
    transitions, weights[:, active_ids] = unpack_params(
        minimize(objective, curvature, tolerance=3e-3)
    )
    return LanguageModel(languages, lexicon, weights, transitions)


def _predict_languages(
    words: TokenizedTexts, model: LanguageModel
) -> dict[str, pa.Array]:
    label_names = pa.array([*model.languages, UNDETERMINED], pa.string())
    text_idx = arrays.owners(words.offsets)
    word_counts = words.counts
    marginals = np.zeros((1, 0))
    if len(text_idx):
        scores = _extract_features(words, model.lexicon).scores(model.weights)
        marginals = forward_backward(scores, words.offsets, model.transitions).marginals
    expected_counts = np.array(
        [np.bincount(text_idx, row, len(word_counts)) for row in marginals]
    )
    # Round off floating-point noise, which varies with a text's position in its batch.
    shares = np.round(expected_counts / np.maximum(word_counts, 1), 9)

    labels = marginals.argmax(axis=0)
    span_offsets = arrays.run_offsets(text_idx * len(label_names) + labels)
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    text_starts = words.text_starts[text_idx[first]]
    spans = pa.StructArray.from_arrays(
        [
            label_names.take(labels[first]),
            words.starts[first] - text_starts,
            words.ends[last] - text_starts,
        ],
        ["lang", "start", "end"],
    )
    return {
        "lang_pred": label_names.take(
            np.where(word_counts > 0, shares.argmax(axis=0), len(label_names) - 1)
        ),
        "score": pa.array(shares.max(axis=0)),
        "spans": arrays.to_list_array(spans, np.searchsorted(first, words.offsets)),
    }
