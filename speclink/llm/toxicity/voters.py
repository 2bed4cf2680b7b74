"""Labeling functions (LFs): cheap heuristics that either flag a text as toxic or abstain."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from speclink.llm.batches import apply_text_udf
from speclink.llm.toxicity.terms import (
    MIN_LIFT,
    MIN_DOCUMENT_FREQUENCY,
    count_terms,
    select_discriminative_terms,
    extract_terms,
)

_NUM_LEARNED_LEXICONS = 6


class LabelingFunction(NamedTuple):
    """Flags a text if ``terms`` occur at least ``min_hits`` times in total, or if the RE2 ``pattern`` matches."""

    name: str
    terms: Sequence[str] = ()
    min_hits: int = 1
    pattern: str | None = None


# Common English abusive terms by category, a few German, French and Spanish terms, and phrase patterns.
DEFAULT_LABELING_FUNCTIONS = (
    LabelingFunction(
        "stupidity",
        "cretin dimwit dumb dumbass fool halfwit idiot idiot* imbecile moron moron* stupid".split(),
    ),
    LabelingFunction(
        "contempt",
        "clown creep disgrace freak jerk loser losers pathetic useless worthless".split(),
    ),
    LabelingFunction(
        "disgust",
        "disgusting filth garbage parasite repulsive scum scum* subhuman trash vermin vile".split(),
    ),
    LabelingFunction(
        "profanity",
        "asshole bastard bitch bitch* bullshit dickhead fuck fuck* shit shithead wanker".split(),
    ),
    LabelingFunction(
        "foreign",
        "abruti arschloch connard dummkopf estúpido gilipollas imbécil mierda salaud vollidiot".split(),
    ),
    LabelingFunction(
        "name_calling",
        pattern=r"(?i)\byou(?:'re| are)? (?:such )?an? (?:\w+ )?(?:idiot|moron|loser|joke)\b",
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)\b(?:(?:will|gonna|'ll) (?:kill|hurt|destroy) you|kill yourself|hope you die)\b",
    ),
    LabelingFunction(
        "dismissal",
        pattern=r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you|i hate you)\b",
    ),
    LabelingFunction(
        "masked",
        pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*1!]t|b[*1!]tch|a\$\$|[i1]d[i1]0t|m0r[o0]n|stup[1!]d)",
    ),
    LabelingFunction("shouting", pattern=r"\bYOU(?: [A-Z']{2,}){2,}!"),
)


def learn_labeling_functions(
    sample: DataFrame, max_terms: int
) -> list[LabelingFunction]:
    """Learn lexicon LFs from a labelled sample to cover languages and slang missing from the built-in lists.

    Terms are selected greedily by how well they cover toxic texts that no earlier term covers. This excludes overly
    short stems and rare words that merely co-occur with abuse. The terms are assigned round-robin to several lexicons.
    """
    discriminative_terms = select_discriminative_terms(sample, max_terms)
    candidates = list(discriminative_terms)
    expected = np.array(list(discriminative_terms.values()))
    toxic_doc_terms = (
        sample.filter("chance >= 0.5")
        .select(extract_terms("text", candidates))
        .toArrow()[0]
        .combine_chunks()
    )
    doc_indices = toxic_doc_terms.value_parent_indices().to_numpy()
    term_ids = pc.index_in(
        toxic_doc_terms.flatten(), pa.array(candidates, pa.string())
    ).to_numpy()

    terms = []
    while len(term_ids):
        observed = np.bincount(term_ids, minlength=len(candidates))
        is_first_occurrence = (np.diff(term_ids, prepend=-1) != 0) | (
            np.diff(doc_indices, prepend=-1) != 0
        )
        eligible = (
            np.bincount(term_ids, is_first_occurrence, len(candidates))
            >= MIN_DOCUMENT_FREQUENCY
        ) & (observed >= MIN_LIFT * expected)
        if not eligible.any():
            break
        best_term_id = np.argmax(eligible * observed * np.log1p(observed / expected))
        terms.append(candidates[best_term_id])
        uncovered = ~np.isin(doc_indices, doc_indices[term_ids == best_term_id])
        doc_indices = doc_indices[uncovered]
        term_ids = term_ids[uncovered]

    lexicons = [
        LabelingFunction(f"learned_{index + 1}", terms[index::_NUM_LEARNED_LEXICONS])
        for index in range(_NUM_LEARNED_LEXICONS)
    ]
    return [
        lf
        for lf in (*lexicons, LabelingFunction("learned_twice", terms, min_hits=2))
        if lf.terms
    ]


def apply_labeling_functions(
    text_column: str, labeling_functions: Sequence[LabelingFunction]
) -> Column:
    """Return the votes on each full text as a bitmask: bit ``i`` is set if LF ``i`` flags it as toxic."""
    vocabulary = sorted({term for lf in labeling_functions for term in lf.terms})
    lexicon_masks = [np.isin(vocabulary, list(lf.terms)) for lf in labeling_functions]

    def label_batch(texts: pa.Array) -> pa.Array:
        term_counts = count_terms(texts, vocabulary)
        vote_masks = np.zeros(len(texts), np.int64)
        for bit, lf in enumerate(labeling_functions):
            votes = (
                np.bincount(
                    term_counts.owners,
                    term_counts.counts * lexicon_masks[bit][term_counts.codes],
                    len(texts),
                )
                >= lf.min_hits
            )
            if lf.pattern:
                votes |= pc.match_substring_regex(texts, lf.pattern).to_numpy(
                    zero_copy_only=False
                )
            vote_masks[votes] |= 1 << bit
        return pa.array(vote_masks)

    return apply_text_udf(label_batch, "long", text_column)
