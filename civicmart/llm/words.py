"""Vectorized tokenization of text batches into word hashes, with no Python loop over the words.

An ``Alphabet`` defines the tokenization rules: it maps a character to its normalized form, or to
the empty string if the character is a word separator.
"""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from civicmart.llm.arrays import mix64, lengths_to_offsets, concat_ranges

Alphabet = Callable[[str], str]


def non_blanks(char: str) -> str:
    """Treat ASCII whitespace as a separator and lowercase only A to Z."""
    if char in " \t\n\v\f\r":
        return ""
    return char.lower() if char.isascii() else char


def alphanumerics(char: str) -> str:
    """Keep ASCII letters, digits and all non-ASCII characters, lowercasing only A to Z."""
    if not char.isascii():
        return char
    return char.lower() if char.isalnum() else ""


def letters(char: str) -> str:
    """Keep Unicode letters and combining marks, converted to lowercase."""
    return char.lower()[0] if unicodedata.category(char)[0] in "LM" else ""


class TokenizedTexts(NamedTuple):
    """A tokenized batch. Positions are code point offsets into the separator-joined texts."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    # Each character's normalized code point plus one, or 0 for a separator.
    codes: np.ndarray
    # Cumulative sum of the character hashes; a word's hash is the sum over its characters.
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def beginnings(self, word_indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the ``length``-character prefix of each given word, which must be that long or more."""
        starts = self.starts[word_indices]
        return self.sums[starts + length] - self.sums[starts]


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column to strings. Nulls become empty, and invalid bytes are escaped losslessly."""
    encoded = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="surrogateescape") for text in encoded]


def tokenize_texts(texts: Sequence[str], alphabet: Alphabet) -> TokenizedTexts:
    """Split the texts into words and hash each word."""
    joined = " ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass")
    code_points = np.frombuffer(joined, np.uint32).astype(np.int64)
    lookup = np.bincount(code_points)
    present = np.flatnonzero(lookup)
    lookup[present] = [
        ord(char) + 1 if char else 0 for char in map(alphabet, map(chr, present))
    ]
    codes = lookup.astype(np.uint32).take(code_points)

    in_word = codes != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    run_lengths = np.diff(starts, prepend=0, append=len(codes))
    position_in_word = concat_ranges(np.zeros_like(run_lengths), run_lengths)
    # Multilinear hashing: multiply a random value for the character by one for its position.
    char_hashes = (
        mix64(~np.arange(run_lengths.max(), dtype=np.uint64)) | np.uint64(1)
    ).take(position_in_word)
    char_hashes *= mix64(lookup.view(np.uint64)).take(code_points)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(char_hashes, out=sums[1:])

    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    offsets = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        sums[ends] - sums[starts], offsets, starts, ends, text_starts, codes, sums
    )


def chain(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine the hash of each word sequence with the hash of the next word."""
    return mix64(prefix_hashes) + word_hashes


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, in order, and the per-text offsets."""
    rolling = hashes
    for shift in range(1, n):
        rolling = chain(rolling[:-1], hashes[shift:])
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return rolling[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)
