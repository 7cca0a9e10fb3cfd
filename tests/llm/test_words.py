"""Tests for the batch tokeniser, using regular expressions as the reference."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicmart.llm.arrays import slice_text_batches
from civicmart.llm.words import (
    alphanumerics,
    non_blanks,
    tokenize_texts,
    decode_strings,
)


@pytest.mark.parametrize(
    "alphabet, pattern",
    [
        (non_blanks, r"[^\x20\x09-\x0D]+"),
        (alphanumerics, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé1 .\n\x00\x1c\u00a0🙂", max_size=12), max_size=5))
def test_hashes_are_equal_iff_tokens_are_equal(alphabet, pattern, texts):
    expected = [re.findall(pattern, text.encode().lower().decode()) for text in texts]
    words = tokenize_texts(texts, alphabet)
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    all_tokens = sum(expected, [])
    hashes = words.hashes.tolist()
    assert len(set(zip(all_tokens, hashes))) == len(set(all_tokens)) == len(set(hashes))


def test_invalid_utf8_bytes_remain_distinct_tokens():
    column = pa.array([b"\xff \xfe \xff", None]).view(pa.string())
    first, second, third = tokenize_texts(decode_strings(column), non_blanks).hashes
    assert first == third != second


def test_batch_slicing_preserves_rows_and_order():
    texts = ["a" * 25, None, "b" * 5, "c" * 5, ""]
    batch = pa.record_batch({"text": texts})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_text_batches([batch], 10)
    ]
    assert len(slices) > 1 and sum(slices, []) == texts
