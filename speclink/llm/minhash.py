"""MinHash sketches and pairwise similarity checks for near-duplicate detection.

Texts are split into words on ASCII whitespace, with A-Z lower-cased. Each text is represented by its set of
shingles of ``shingle_words`` words. A shorter text yields one shingle, and a text without words yields none.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from speclink.llm.batches import make_list_array, make_struct_array
from speclink.llm.words import WHITESPACE, shingle_hashes, split_words

SKETCH_SCHEMA = "n_shingles long, set_digest binary, buckets array<long>, signature binary, parities binary"
PARITY_BITS = 2048

_SHINGLES_PER_BATCH = 256
_VERIFICATION_RISK = 1e-8


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH that links texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A pair with similarity s shares no band with probability (1 - s ** band_size) ** bands. With the defaults, this
    false negative rate is 5e-6 at the threshold and below 1e-8 for similarities of 0.85 or more.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                f"The threshold must be above 0 and at most 1, and all sizes positive: {self}"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid floating-point error at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def min_agreement(self) -> int:
        """The number of matching MinHash values that a pair at the threshold reaches with high probability."""
        n = self.bands * self.band_size
        p = Fraction(*self.ratio)
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(binomial_cdf)
            if probability > _VERIFICATION_RISK
        )

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts), WHITESPACE)
        hashes = shingle_hashes(words.hashes(), words.remaining(), self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.bounds):
            shingles = np.sort(
                hashes[start:end][: max(1, end - start - self.shingle_words + 1)]
            )
            shingle_sets.append(
                np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
            )
        return shingle_sets

    def hashed_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of 64-bit hashes."""
        return pa.array(
            [shingles.view(np.int64) for shingles in self._hashed_sets(texts)],
            pa.list_(pa.int64()),
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute a ``SKETCH_SCHEMA`` struct for each text, using multiply-add-shift universal hashing.

        ``buckets`` holds one hash per band and ``signature`` one byte per MinHash value. Each bit of ``parities``
        is set if an odd number of shingles hash to it.
        """
        n_hashes = self.bands * self.band_size
        multipliers, addends, band_multipliers = np.random.PCG64(self.seed).random_raw(
            (3, n_hashes)
        )
        min_hashes = np.full((len(texts), n_hashes), np.iinfo(np.uint64).max, np.uint64)
        sizes, digests, parities = [], [], []
        for text_min_hashes, shingles in zip(min_hashes, self._hashed_sets(texts)):
            keys = shingles >> 32
            for start in range(0, len(keys), _SHINGLES_PER_BATCH):
                hashes = keys[start : start + _SHINGLES_PER_BATCH, None] * multipliers
                hashes += addends
                np.minimum(text_min_hashes, hashes.min(axis=0), out=text_min_hashes)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            parities.append(
                np.packbits(
                    np.bincount(keys.astype(int) % PARITY_BITS, minlength=PARITY_BITS)
                    & 1
                )
            )

        min_hashes >>= 32
        buckets = (
            (min_hashes * band_multipliers)
            .reshape(-1, self.band_size)
            .sum(axis=1)
            .view(np.int64)
        )
        return make_struct_array(
            n_shingles=pa.array(sizes, pa.int64()),
            set_digest=pa.array(digests, pa.binary()),
            buckets=make_list_array(np.arange(len(texts) + 1) * self.bands, buckets),
            signature=pa.array(map(bytes, min_hashes.astype(np.uint8)), pa.binary()),
            parities=pa.array(map(bytes, parities), pa.binary()),
        )

    def within_reach(
        self, total_sizes: np.ndarray, hamming_distances: np.ndarray
    ) -> np.ndarray:
        """Return which pairs could meet the threshold. Each differing parity bit implies a shingle unique to one side."""
        numerator, denominator = self.ratio
        return hamming_distances * (denominator + numerator) <= total_sizes * (
            denominator - numerator
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def linked(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two texts' shingle sets meets the threshold."""
        left_shingles = self._shingles(left)
        right_shingles = self._shingles(right)
        overlap, (numerator, denominator) = (
            len(left_shingles & right_shingles),
            self.ratio,
        )
        return (
            overlap > 0
            and overlap * denominator
            >= (len(left_shingles) + len(right_shingles) - overlap) * numerator
        )
