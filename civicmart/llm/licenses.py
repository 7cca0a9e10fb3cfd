"""Licence text detection using k-gram matching and diagonal voting.

Each word k-gram in a text is joined by hash to its occurrences in the templates. A hit votes for a
*diagonal*: its position in the text minus its position in the template. An exact match puts all its
votes on one diagonal, while an inserted or deleted word shifts the remaining votes to an adjacent
one. Nearby diagonals are merged into bands, and bands with enough votes are verified by aligning
the words with the template by edit distance.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from civicmart.llm import arrays
from civicmart.llm.documents import row_key
from civicmart.llm.license_templates import TEMPLATES, Template
from civicmart.llm.words import (
    TokenizedTexts,
    alphanumerics,
    ngram_hashes,
    tokenize_texts,
    decode_strings,
)
from civicmart.operators.skew import lookup_join
from civicmart.session import checkpoint

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "first_word": pa.int64(),
            "n_words": pa.int64(),
            "template": pa.int32(),
            "label": pa.string(),
            "similarity": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all licence ``matches`` (in text order) per input row.

    Each match contains ``first_word`` (zero-based), ``n_words``, the ``template`` index and
    ``label``, ``similarity`` (1 - edit distance / template word count), and the code point offsets
    ``start`` and ``end``. Matches of different templates may overlap, as may exact matches. Null
    text is treated as empty; ids may be null or duplicated; other columns are ignored.
    """
    template_words = tokenize_texts(
        [template.text for template in templates], alphanumerics
    )
    max_edits = (
        template_words.counts
        * np.array([100 - template.percent for template in templates])
        // 100
    )
    # Each edit changes at most k of a template's k-grams, so a match must contain all the others.
    min_votes = template_words.counts - k + 1 - k * max_edits
    if k < 1 or not templates or (min_votes < 1).any():
        raise ValueError(
            f"Every template must keep {k} words in a row, whatever its edits"
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            words = tokenize_texts(decode_strings(batch["text"]), alphanumerics)
            matches = [
                _match_templates(
                    words, text_idx, regions or (), template_words, max_edits, templates
                )
                for text_idx, regions in enumerate(batch["regions"].to_pylist())
            ]
            columns = [batch["doc_id"], words.counts, pa.array(matches, _MATCHES_TYPE)]
            yield pa.record_batch(columns, ["doc_id", "n_words", "matches"])

    docs = docs.select("doc_id", row_key().alias("row_key"), "text")
    hits = _find_kgram_hits(
        docs, _build_template_index(template_words, max_edits, min_votes, k), k
    )
    schema = docs.select("doc_id").schema.toDDL().removesuffix(" NOT NULL")
    schema += f", n_words long, matches {from_arrow_type(_MATCHES_TYPE).simpleString()}"
    return lookup_join(
        docs, checkpoint(_find_candidate_regions(hits)), ["row_key"], "left"
    ).mapInArrow(verify_candidates, schema)


def _build_template_index(
    template_words: TokenizedTexts, max_edits: np.ndarray, min_votes: np.ndarray, k: int
) -> pa.Table:
    kgrams, offsets = ngram_hashes(template_words.hashes, template_words.offsets, k)
    template_ids = arrays.owners(offsets)
    return pa.table(
        {
            "kgram": kgrams.view(np.int64),
            "template": template_ids,
            "template_place": np.arange(len(kgrams)) - offsets[template_ids],
            "edits": max_edits[template_ids],
            "needed": min_votes[template_ids],
        }
    )


def _find_kgram_hits(docs: DataFrame, template_index: pa.Table, k: int) -> DataFrame:
    """Return every k-gram shared by a text and a template, with its ``diagonal``."""

    def hash_kgrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            words = tokenize_texts(decode_strings(batch["text"]), alphanumerics)
            kgrams, offsets = ngram_hashes(words.hashes, words.offsets, k)
            kgrams = arrays.to_list_array(kgrams.view(np.int64), offsets)
            yield pa.record_batch({"row_key": batch["row_key"], "kgrams": kgrams})

    hashed_docs = docs.select("row_key", "text").mapInArrow(
        hash_kgrams, "row_key long, kgrams array<long>"
    )
    kgrams = hashed_docs.select(
        "row_key", F.posexplode("kgrams").alias("place", "kgram")
    )
    hits = lookup_join(
        kgrams, docs.sparkSession.createDataFrame(template_index), ["kgram"]
    )
    return hits.withColumn("diagonal", F.col("place") - F.col("template_place"))


def _find_candidate_regions(hits: DataFrame) -> DataFrame:
    """Return each text's diagonal bands (``low`` to ``high``) that meet the vote threshold."""
    group_cols = ["row_key", "template", "edits", "needed"]
    votes = hits.groupBy(*group_cols, "diagonal").agg(
        F.count_distinct("template_place").alias("votes")
    )
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("edits")
    banded_votes = votes.repartition("row_key").withColumn(
        "band", F.count_if(is_new_band).over(window)
    )
    bands = banded_votes.groupBy(*group_cols, "band").agg(
        F.sum("votes").alias("votes"),
        F.min("diagonal").alias("low"),
        F.max("diagonal").alias("high"),
    )
    regions = F.collect_list(F.struct("template", "low", "high")).alias("regions")
    return bands.where("votes >= needed").groupBy("row_key").agg(regions)


def _match_templates(
    words: TokenizedTexts,
    text_idx: int,
    regions: Sequence[dict],
    template_words: TokenizedTexts,
    max_edits: np.ndarray,
    templates: Sequence[Template],
) -> list[tuple]:
    text_slice = slice(words.offsets[text_idx], words.offsets[text_idx + 1])
    matches = set()
    for region in regions:
        template_id = region["template"]
        pattern = template_words.hashes[
            template_words.offsets[template_id] : template_words.offsets[
                template_id + 1
            ]
        ]
        offset = max(region["low"] - max_edits[template_id], 0)
        candidate = words.hashes[text_slice][
            offset : region["high"] + len(pattern) + max_edits[template_id]
        ]
        for start, end, distance in _find_alignments(
            candidate, pattern, max_edits[template_id]
        ):
            char_span = (
                words.starts[text_slice][offset + start],
                words.ends[text_slice][offset + end - 1],
            )
            match_fields = (
                offset + start,
                end - start,
                template_id,
                templates[template_id].label,
            )
            matches.add(
                (
                    *match_fields,
                    1 - distance / len(pattern),
                    *(char_span - words.text_starts[text_idx]),
                )
            )
    return sorted(matches)


def _find_alignments(
    words: np.ndarray, pattern: np.ndarray, max_edits: int
) -> Iterator[tuple]:
    """Yield (start, end, edit distance) for disjoint spans within ``max_edits`` of ``pattern``.

    Runs Sellers' dynamic programming algorithm row by row. Each cell encodes cost * scale + start.
    """
    scale = len(words) + 1
    row = np.arange(scale)
    insertion_costs = row * scale
    for word in pattern:
        next_row = row + scale
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + (words != word) * scale)
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    costs, starts = np.divmod(row, scale)
    is_matched = np.zeros(len(words), bool)
    for end in sorted(np.flatnonzero(costs <= max_edits), key=costs.__getitem__):
        if not is_matched[starts[end] : end].any():
            is_matched[starts[end] : end] = True
            yield starts[end], end, costs[end]
