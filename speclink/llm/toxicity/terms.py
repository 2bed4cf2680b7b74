"""Extract terms from text: lowercased words and their prefix stems, marked with an asterisk as in ``idio*``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from speclink.llm.batches import apply_text_udf, make_list_array
from speclink.llm.words import NOT_ALPHANUMERIC, fold_case, split_words

# Cap each term's count per text so that text length neither dilutes nor inflates the signal.
MAX_TERM_FREQUENCY = 3
# A discriminative term must occur in at least this many toxic texts, with at least this lift over its expected count.
MIN_DOCUMENT_FREQUENCY = 3
MIN_LIFT = 8

_STEM_LENGTHS = range(3, 9)


class TermCounts(NamedTuple):
    """Sparse counts sorted by ``owners``: text ``owners[i]`` contains ``vocabulary[codes[i]]`` ``counts[i]`` times."""

    owners: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def count_terms(texts: pa.Array, vocabulary: Sequence[str] | None = None) -> TermCounts:
    """Count term occurrences in each full text, restricted to ``vocabulary`` if given."""
    words = split_words(fold_case(texts), NOT_ALPHANUMERIC)
    lengths = pc.utf8_length(words.spellings)
    forms = [words.spellings]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            pc.if_else(pc.greater(lengths, length), words.spellings, None), 0, length
        )
        forms.append(pc.binary_join_element_wise(stems, "*", ""))
    terms = pa.concat_arrays(forms)
    vocabulary_array = (
        terms.drop_null().unique()
        if vocabulary is None
        else pa.array(vocabulary, pa.string())
    )

    term_ids = (
        pc.index_in(terms, vocabulary_array)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(forms), len(words.spellings))
    )
    in_vocabulary = (term_ids >= 0).any(axis=0)[words.codes]
    matched_ids = term_ids[:, words.codes[in_vocabulary]]
    packed_keys, counts = np.unique(
        (words.owners()[in_vocabulary] << 32 | matched_ids)[matched_ids >= 0],
        return_counts=True,
    )
    return TermCounts(
        packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, vocabulary_array
    )


def extract_terms(text_column: str, vocabulary: Sequence[str] | None = None) -> Column:
    """Return an array of a text's terms, each repeated once per occurrence up to ``MAX_TERM_FREQUENCY`` times."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        term_counts = count_terms(texts, vocabulary)
        repeated_indices = np.repeat(
            np.arange(len(term_counts.codes)),
            np.minimum(term_counts.counts, MAX_TERM_FREQUENCY),
        )
        offsets = np.searchsorted(
            term_counts.owners[repeated_indices], np.arange(len(texts) + 1)
        )
        return make_list_array(
            offsets, term_counts.vocabulary.take(term_counts.codes[repeated_indices])
        )

    return apply_text_udf(extract_batch, "array<string>", text_column)


def select_discriminative_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the terms most indicative of toxicity, each with its expected count in toxic texts under independence.

    ``sample`` has ``text`` and ``chance``, the probability that the text is toxic.
    """
    class_sums = F.sum("chance").alias("toxic"), F.sum(1 - col("chance")).alias("clean")
    n_toxic, n_clean = (total or 0.0 for total in sample.agg(*class_sums).first())
    top_terms = (
        sample.select("chance", extract_terms("text").alias("terms"))
        .select("*", posexplode("terms").alias("place", "term"))
        .selectExpr("chance", "term", "term <=> get(terms, place - 1) AS is_repeat")
        .groupBy("term")
        .agg(*class_sums, expr("sum(IF(is_repeat, 0, chance)) AS toxic_texts"))
        .withColumn("expected", (col("clean") + 0.5) * (n_toxic + 1) / (n_clean + 1))
        .filter(
            f"round(toxic_texts) >= {MIN_DOCUMENT_FREQUENCY} AND toxic >= {MIN_LIFT} * expected"
        )
        .orderBy(
            expr("round(toxic * ln(toxic / expected), 6)").desc(),
            F.length("term").desc(),
            "term",
        )
        .limit(max_terms)
    )
    return {row.term: row.expected for row in top_terms.collect()}
