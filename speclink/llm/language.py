"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length one to three, taken from lower-cased words padded
with a space at either end. Frequency ties are broken by code point order. A text is assigned the language whose
profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from speclink.llm.batches import (
    SLICE_BYTES,
    apply_text_udf,
    slice_by_size,
    make_struct_array,
    unused_column_name,
    sanitize_text,
    expand_struct,
)
from speclink.llm.words import fold_case

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_LETTER_PATTERN = r"\p{L}"
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_CHARS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram rank lookup table for all languages. Each n-gram is packed into an integer, 21 bits per code point."""

    languages: list[str]
    grams: np.ndarray  # sorted, with a trailing sentinel that matches no n-gram
    ranks: (
        np.ndarray
    )  # indexed by n-gram and language; ``size`` if the n-gram is not in the profile
    size: int


def _extract_letters(texts: pa.Array) -> list[str]:
    return [
        text.translate(_LETTER_TRANSLATION_TABLE).decode()
        for text in fold_case(texts).cast(pa.binary()).to_pylist()
    ]


def _count_ngrams(letters: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts for a string of letters and spaces."""
    padded, chunk_counts = f" {letters}  ", []
    for start in range(0, len(padded) - 2, _CHARS_PER_CHUNK):
        chunk = padded[start : start + _CHARS_PER_CHUNK + 2]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        first_is_letter = code_points[:-2] != ord(" ")
        second_is_letter = code_points[1:-1] != ord(" ")
        unigrams = code_points[:-2] << 42
        bigrams = unigrams | code_points[1:-1] << 21
        trigrams = bigrams | code_points[2:]
        ngrams = [
            unigrams[first_is_letter],
            bigrams[first_is_letter | second_is_letter],
            trigrams[second_is_letter],
        ]
        chunk_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), 4 * SLICE_BYTES
        ):
            languages = batch["language"][batch_slice]
            texts = batch["text"][batch_slice]
            for language in languages.unique():
                ngrams, counts = _count_ngrams(
                    " ".join(
                        _extract_letters(texts.filter(pc.equal(languages, language)))
                    )
                )
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def fit_language_profiles(
    documents: DataFrame,
    size: int = 1000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Build a profile for each language from the ``size`` most frequent n-grams in its documents.

    Documents with no language label or no letters are ignored, and duplicate rows are counted each time. Counts
    are pre-aggregated within each task, so a dominant language does not skew the shuffle.
    """
    labeled = documents.select(
        col(language_column).cast("string"), sanitize_text(text_column)
    ).toDF("language", "text")
    counts = labeled.filter(col("language") != UNDETERMINED).mapInArrow(
        _count_ngrams_by_language, "language string, gram long, n long"
    )
    frequency_window = Window.partitionBy("language").orderBy(desc("n"), "gram")
    top_ngrams = (
        counts.groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .select("language", "gram", row_number().over(frequency_window).alias("place"))
        .filter(col("place") <= size)
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
    )
    languages, language_indices = np.unique(
        top_ngrams["language"].to_numpy(), return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy(), return_inverse=True
    )
    ranks = np.full((len(ngrams) + 1, len(languages)), size, np.min_scalar_type(size))
    ranks[ngram_indices, language_indices] = top_ngrams["place"].to_numpy() - 1
    return LanguageProfiles(
        languages.tolist(), np.append(ngrams, np.iinfo(np.int64).max), ranks, size
    )


def _find_nearest_language(
    profiles: LanguageProfiles, max_ngrams: int, letters: str
) -> tuple[str, float]:
    ngrams, counts = _count_ngrams(letters)
    top_ngrams = ngrams[
        np.argsort(-counts, kind="stable")[: min(max_ngrams, profiles.size)]
    ]
    indices = np.searchsorted(profiles.grams, top_ngrams)
    ranks = profiles.ranks[np.where(profiles.grams[indices] == top_ngrams, indices, -1)]
    out_of_place = np.where(
        ranks == profiles.size,
        profiles.size,
        np.abs(ranks - np.arange(len(top_ngrams))[:, None]),
    )
    distances = out_of_place.sum(axis=0)
    nearest = distances.argmin()
    return profiles.languages[nearest], 1 - distances[nearest] / (
        len(top_ngrams) * profiles.size
    )


def _identify_batch(
    profiles: LanguageProfiles, max_ngrams: int, texts: pa.Array
) -> pa.Array:
    letters = _extract_letters(texts)
    has_letter_mask = pc.match_substring_regex(
        pa.array(letters, pa.string()), _LETTER_PATTERN
    ).to_pylist()
    predictions = [
        (
            _find_nearest_language(profiles, max_ngrams, text)
            if has_letter and profiles.languages
            else (UNDETERMINED, 0.0)
        )
        for text, has_letter in zip(letters, has_letter_mask)
    ]
    return make_struct_array(
        lang_pred=pa.array([language for language, _ in predictions], pa.string()),
        score=pa.array([score for _, score in predictions], pa.float64()),
    )


def _predict_language(
    profiles: LanguageProfiles, max_ngrams: int, text_column: str
) -> Column:
    return apply_text_udf(
        partial(_identify_batch, profiles, max_ngrams),
        "lang_pred string, score double",
        text_column,
    )


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    max_ngrams: int = 300,
    text_column: str = "text",
) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` columns, without a shuffle.

    Uses the ``max_ngrams`` most frequent n-grams of the full text. ``score`` is 1 if all have the same rank in the
    language's profile and 0 if none appear in it. Ties resolve to the language whose name sorts first.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if there are no profiles.
    """
    return expand_struct(
        documents, _predict_language(profiles, max_ngrams, text_column)
    )


def filter_known_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.25,
    max_ngrams: int = 300,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score`` against any language profile, unchanged.

    Null texts and texts without letters are always dropped. If there are no profiles, all other rows are kept.
    """
    if not profiles.languages:
        return documents.filter(sanitize_text(text_column).rlike(_LETTER_PATTERN))
    temp_column = unused_column_name(documents, "prediction")
    scored = documents.withColumn(
        temp_column, _predict_language(profiles, max_ngrams, text_column)
    )
    return scored.filter(
        (col(temp_column)["lang_pred"] != UNDETERMINED)
        & (col(temp_column)["score"] >= min_score)
    ).drop(temp_column)
