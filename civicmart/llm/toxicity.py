"""Toxicity scoring with weak supervision (Ratner et al., "Data programming", NeurIPS 2016).

1. Labeling functions (voters) are applied to every text: word lists, regex patterns and, if some
   labels are available, lexicons induced from the labeled texts, which cover other languages.
2. A generative label model estimates the accuracies and correlations of the labeling functions
   from their votes on all documents, and assigns each document a probability of being toxic.
3. A logistic regression on words, stems and lexicon counts is trained on those probabilities.
   Scoring uses only this classifier and the document text.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm import arrays
from civicmart.llm.documents import (
    pack_row_struct,
    sample_per_class,
    unpack_row_struct,
    with_texts,
)
from civicmart.llm.label_model import LabelModel, fit_label_model
from civicmart.llm.optimize import minimize
from civicmart.llm.terms import (
    TermCounts,
    count_terms,
    find_terms,
    select_top_terms,
    hash_terms,
)
from civicmart.llm.words import letters, tokenize_texts, decode_strings
from civicmart.operators.skew import lookup_join
from civicmart.session import checkpoint, stored

THRESHOLD = 0.7

# Common abusive English terms by category. A trailing asterisk matches any suffix.
WORD_LISTS = {
    "insults": (
        "idiot*",
        "moron*",
        "stupid*",
        "imbecil*",
        "cretin*",
        "loser",
        "losers",
        "clown",
        "clowns",
        "dumb",
        "fool",
        "fools",
        "jerk",
        "jerks",
    ),
    "contempt": (
        "scum",
        "scumbag*",
        "trash",
        "vermin",
        "filth",
        "worthless",
        "pathetic",
        "disgusting",
        "despicable",
        "repulsive",
    ),
    "profanity": (
        "fuck*",
        "shit",
        "shitty",
        "bullshit",
        "asshole*",
        "bitch*",
        "bastard*",
    ),
}
# Regular expressions (RE2 syntax) for abusive phrasing and tone.
PATTERNS = {
    "threat": r"(?i)\b(kill|hurt|destroy) (you|yourself)\b|\b(drop dead|go to hell|shut up)\b",
    "name_calling": r"(?i)\byou(['’]re| are) (such an?|nothing but|a piece of)\b",
    "masked_word": r"[A-Za-z][*$#]{2,}[A-Za-z]",
    "shouting": r"[A-Z]{3,}\W+[A-Z]{3,}\W+[A-Z]{3,}",
    "exclaiming": r"[!?]{3}",
}
# One lexicon is induced from the labels for each of these minimum precisions.
LEXICON_PRECISIONS = (0.98, 0.85, 0.6)
# Thresholds for two more labeling functions that span all lexicons: the number of distinct
# matching words, and that number as a fraction of the text's word count.
SEVERAL_WORDS, DENSE_SHARE = 2, 0.005
MAX_TERMS = 2048
REGULARIZATION_STRENGTH = 0.1


class Vocabulary(NamedTuple):
    """Term hashes and their lexicon membership matrix (lexicons x terms)."""

    terms: np.ndarray
    listed: np.ndarray

    @classmethod
    def of(cls, lexicons: Sequence[np.ndarray], base_terms: np.ndarray) -> "Vocabulary":
        """Build a vocabulary of ``base_terms``, in order, followed by the other lexicon terms."""
        terms, _ = arrays.factorize(np.concatenate([base_terms, *lexicons]))
        membership = [np.isin(terms, lexicon) for lexicon in lexicons]
        return cls(terms, np.array(membership, bool).reshape(len(lexicons), len(terms)))

    def read(self, texts: pa.Array) -> tuple[TermCounts, np.ndarray, np.ndarray]:
        """Return the term counts, lexicon hits and word count of each text.

        Hits count distinct matching words, with a column per lexicon and a last one for their union.
        """
        words = tokenize_texts(decode_strings(texts), letters)
        rows, word_indices, columns = find_terms(words, self.terms)
        hits = [
            np.diff(
                np.searchsorted(
                    arrays.distinct(word_indices[in_lexicon[columns]]), words.offsets
                )
            )
            for in_lexicon in (*self.listed, self.listed.any(axis=0))
        ]
        return count_terms(rows, columns), np.stack(hits, axis=1), words.counts

    def features(self, texts: pa.Array) -> TermCounts:
        """Build the feature matrix: log-scaled term counts, lexicon hits and length, plus a bias."""
        term_counts, hits, lengths = self.read(texts)
        dense = np.column_stack(
            [np.log2(1 + hits), np.log10(1 + lengths), np.ones(len(texts))]
        )
        rows, columns = np.nonzero(dense)
        return TermCounts(
            np.concatenate([term_counts.rows, rows]),
            np.concatenate([term_counts.columns, columns + len(self.terms)]),
            np.concatenate([np.log10(1 + term_counts.counts), dense[rows, columns]]),
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.terms) + len(self.listed) + 3


class ToxicityModel(NamedTuple):
    """The trained classifier, plus its labeling function names and label model for inspection."""

    vocabulary: Vocabulary
    weights: np.ndarray
    voters: list[str]
    label_model: LabelModel

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, columns, values = self.vocabulary.features(texts)
        return _sigmoid(np.bincount(rows, self.weights[columns] * values)).round(9)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    word_lists: Mapping[str, Sequence[str]] = WORD_LISTS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_size: int = 10_000,
) -> ToxicityModel:
    """Fit a toxicity model, optionally using ``labels`` (``doc_id``, ``toxic``) for some documents.

    The label model uses the votes on every document. The lexicons and the classifier are fitted on
    at most ``sample_size`` texts per class. Duplicate texts count once. Labels that are null or
    have a null id are skipped; conflicts are resolved by majority vote, and ties stay unlabeled.
    If ``docs`` is empty, the model scores every text 0.5.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicons = {name: hash_terms(entries) for name, entries in word_lists.items()}
    if labels is None:
        labels = docs.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    known_labels = checkpoint(_majority_labels(docs, labels))
    lexicons |= _induce_lexicons(_sample_examples(known_labels, docs, sample_size))

    voter_names = [*lexicons, "several_words", "dense_words", *patterns]
    votes = _compute_votes(
        docs, list(lexicons.values()), list(patterns.values())
    ).distinct()
    votes = checkpoint(votes.join(known_labels, "text_key", "left"))
    label_model, posteriors = _fit_label_posteriors(
        votes, len(voter_names), len(lexicons)
    )
    targets = lookup_join(votes, posteriors, ["votes"]).select(
        "text_key", F.coalesce("target", "posterior").alias("target")
    )

    examples = _sample_examples(targets, docs, sample_size)
    vocabulary = Vocabulary.of(
        list(lexicons.values()), select_top_terms(examples, MAX_TERMS)[0]
    )
    return ToxicityModel(
        vocabulary,
        _fit_logistic_regression(examples, vocabulary),
        voter_names,
        label_model,
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, replacing any existing column of that name.

    The full text is scored, and null text is treated as empty.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = arrays.slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([model.scores(chunk["text"]) for chunk in chunks])
        )

    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it again.
    return docs.withColumn("score", score.asNondeterministic()("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all input columns."""
    scored = with_toxicity(pack_row_struct(docs, text=F.col("text")), model)
    return unpack_row_struct(scored.filter(F.col("score") < threshold))


def _majority_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    doc_margins = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_margins = doc_margins.agg(
        F.sum(2 * F.col("toxic").cast("int") - 1).alias("lead")
    )
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_key")).distinct()
    text_margins = (
        keys.join(doc_margins, "doc_id")
        .groupBy("text_key")
        .agg(F.sum("lead").alias("lead"))
    )
    return text_margins.filter("lead != 0").selectExpr(
        "text_key", "double(lead > 0) target"
    )


def _sample_examples(
    targets: DataFrame, docs: DataFrame, sample_size: int
) -> DataFrame:
    sample = sample_per_class(
        targets.selectExpr("*", "target >= 0.5 toxic"), "toxic", sample_size
    )
    return stored(with_texts(sample, docs))


def _collect_features(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[TermCounts, pa.Table]:
    """Collect a bounded sample's features, ``target`` and ``weight`` in deterministic order."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            rows, columns, values = vocabulary.features(batch["text"])
            order = np.argsort(rows, kind="stable")
            offsets = arrays.lengths_to_offsets(np.bincount(rows))
            batch = batch.drop_columns("text")
            batch = batch.append_column(
                "columns", arrays.to_list_array(columns[order], offsets)
            )
            yield batch.append_column(
                "values", arrays.to_list_array(values[order], offsets)
            )

    feature_schema = "columns array<long>, values array<double>"
    schema = f"text_key long, target double, weight double, {feature_schema}"
    table = examples.select("text_key", "target", "weight", "text").mapInArrow(
        extract_features, schema
    )
    table = table.toArrow().sort_by("text_key")
    columns, offsets = arrays.from_list_array(table["columns"])
    return (
        TermCounts(
            arrays.owners(offsets), columns, arrays.from_list_array(table["values"])[0]
        ),
        table,
    )


def _induce_lexicons(examples: DataFrame) -> dict[str, np.ndarray]:
    """Build lexicons from the terms that are predictive of toxic examples.

    A term is included only if it ranks highest in at least one toxic text. This excludes harmless
    rare words from a toxic text that has many near-duplicates.
    """
    terms, precision = select_top_terms(examples, MAX_TERMS)
    (rows, columns, _), toxic_examples = _collect_features(
        examples.filter("toxic"), Vocabulary.of([], terms)
    )
    rows = rows[columns < len(terms)]
    columns = columns[columns < len(terms)]
    lexicons = {}
    for min_precision in LEXICON_PRECISIONS:
        best_ranks = np.full(len(toxic_examples), len(terms))
        meets_precision = precision[columns] >= min_precision
        np.minimum.at(best_ranks, rows[meets_precision], columns[meets_precision])
        lexicons[f"learned_{min_precision}"] = terms[
            np.unique(best_ranks[best_ranks < len(terms)])
        ]
    return lexicons


def _compute_votes(
    docs: DataFrame, lexicons: Sequence[np.ndarray], patterns: Sequence[str]
) -> DataFrame:
    """Return ``text_key`` and ``votes``, a bitmask of the labeling functions that fire."""
    if len(lexicons) + len(patterns) > 61:
        raise ValueError("There is room for 63 voters")
    vocabulary = Vocabulary.of(lexicons, hash_terms([]))

    def apply_labeling_functions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_stats = [
                vocabulary.read(chunk["text"])[1:]
                for chunk in arrays.slice_text_batches([batch])
            ]
            hits, lengths = map(np.concatenate, zip(*chunk_stats))
            vote_matrix = np.column_stack(
                [
                    hits[:, :-1] > 0,
                    hits[:, -1] >= SEVERAL_WORDS,
                    hits[:, -1] > DENSE_SHARE * lengths,
                    *(
                        pc.match_substring_regex(batch["text"], pattern)
                        for pattern in patterns
                    ),
                ]
            )
            votes = vote_matrix @ (1 << np.arange(vote_matrix.shape[1]))
            yield pa.record_batch({"text_key": batch["text_key"], "votes": votes})

    keyed_texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    return keyed_texts.mapInArrow(apply_labeling_functions, "text_key long, votes long")


def _fit_label_posteriors(
    votes: DataFrame, num_voters: int, num_lexicons: int
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``posterior`` of each observed vote pattern."""
    counts = votes.groupBy("votes", "target").count().toArrow()
    counts = counts.sort_by([("votes", "ascending"), ("target", "ascending")])
    masks = counts["votes"].to_numpy()
    vote_matrix = masks[:, None] >> np.arange(num_voters) & 1
    initial_guess = vote_matrix[:, :num_lexicons].any(axis=1).astype(float)
    model = fit_label_model(
        vote_matrix,
        counts["count"].to_numpy(),
        counts["target"].to_numpy(),
        initial_guess,
    )
    masks, first_indices = np.unique(masks, return_index=True)
    posteriors = pa.table(
        {"votes": masks, "posterior": model.posterior(vote_matrix[first_indices])}
    )
    return model, votes.sparkSession.createDataFrame(posteriors)


def _fit_logistic_regression(examples: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    (rows, columns, values), table = _collect_features(examples, vocabulary)
    target, weight = table["target"].to_numpy(), table["weight"].to_numpy()
    weight = weight * len(weight) / max(weight.sum(), 1)

    def objective(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(rows, coefs[columns] * values)
        loss = weight @ (np.logaddexp(0, logits) - target * logits)
        errors = weight * (_sigmoid(logits) - target)
        gradient = np.bincount(columns, errors[rows] * values, len(coefs))
        return (
            loss + REGULARIZATION_STRENGTH / 2 * coefs @ coefs,
            gradient + REGULARIZATION_STRENGTH * coefs,
        )

    curvature = REGULARIZATION_STRENGTH + 0.01 * np.bincount(
        columns, weight[rows] * values**2, vocabulary.width
    )
    return minimize(objective, curvature, tolerance=1e-5)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
