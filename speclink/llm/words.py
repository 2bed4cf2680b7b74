"""Tokenize a batch of texts without allocating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# 2^64 divided by the golden ratio: an odd hash multiplier that mixes each bit into the higher bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The words of text ``i`` are ``spellings[codes[bounds[i]:bounds[i + 1]]]``."""

    bounds: np.ndarray
    codes: np.ndarray
    spellings: pa.Array

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary = self.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and concatenated UTF-8 bytes of a string array."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_bytes(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a string array from offsets and UTF-8 bytes; the inverse of ``to_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def fold_case(texts: pa.Array) -> pa.Array:
    """Lowercase Unicode text and replace each run of non-ASCII characters other than letters and marks with a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\x00-\x7F]+", " "
    )


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split each text into words on the given ASCII separators."""
    offsets, data = to_bytes(texts)
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    word_mask = is_word_byte.take(data)

    follows_boundary = np.append(True, ~word_mask)
    follows_boundary[offsets] = True
    start_mask = word_mask & follows_boundary[:-1]
    words = from_bytes(
        np.flatnonzero(np.append(start_mask[word_mask], True)), data[word_mask]
    ).dictionary_encode()
    return TokenizedTexts(
        np.searchsorted(np.flatnonzero(start_mask), offsets),
        words.indices.to_numpy(),
        words.dictionary,
    )


def shingle_hashes(
    word_hashes: np.ndarray, remaining: np.ndarray, size: int
) -> np.ndarray:
    """Hash the shingle of ``size`` words starting at each word, truncated at the end of its text."""
    hashes = word_hashes.copy()
    for step in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes[:-step] += word_hashes[step:] * (remaining[:-step] > step)
    return hashes
