"""Classify URLs using a weighted vocabulary, with host and path rules as overrides.

A single Aho-Corasick pass finds all terms in a URL, regardless of vocabulary size. A match counts only as a whole
word, or as part of a word made up entirely of terms: "freecasino" has two matches and "essex" has none.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

from speclink.llm.batches import (
    apply_text_udf,
    make_struct_array,
    unused_column_name,
    sanitize_text,
    expand_struct,
)

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied when the URL path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms and thresholds.

    A URL is blocked if it matches any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5


# Terms associated with adult, gambling, pharmacy, piracy and advertising sites, in three tiers: unambiguous,
# topical, and generic. Generic terms are a weak signal without a topical match.
_STRICT_TERMS = (
    "bdsm camgirl camgirls hentai milf porn porno pornography sexcam sexchat warez xxx"
)
_TOPICAL_TERMS = """ads adserver adult bet bets betting blackjack casino casinos cialis crack dating erotic escort escorts
    fetish gambling hookup jackpot keygen loan loans lottery naked nude nudes payday pharmacy pill pills poker
    popunder replica roulette sex sexy slots spam steroids torrent torrents viagra webcam"""
_GENERIC_TERMS = "bonus buy cams cash cheap click discount farm fast free girls hot prize spins track tracker win winner"

SPAM_AND_ADULT = Vocabulary(
    strict=_STRICT_TERMS.split(),
    soft=dict.fromkeys(_TOPICAL_TERMS.split(), 1.0)
    | dict.fromkeys(_GENERIC_TERMS.split(), 0.5),
)


def _match_terms(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    """Return the distinct terms in runs of adjacent matches that start and end on word boundaries."""
    text = f" {unquote(url).lower()} "
    candidates, ends = [], set()
    for last_index, term in automaton.iter(text) if len(automaton) else ():
        start = last_index + 1 - len(term)
        if start in ends or not text[start - 1].isalpha():
            candidates.append((start, last_index + 1, term))
            ends.add(last_index + 1)
    terms, starts = set(), set()
    for start, end, term in reversed(candidates):
        if end in starts or not text[end].isalpha():
            terms.add(term)
            starts.add(start)
    return sorted(terms)


def _scan_urls(
    automaton: ahocorasick.Automaton, weights: Mapping[str, float], urls: pa.Array
) -> pa.Array:
    matches = [_match_terms(automaton, url) for url in urls.to_pylist()]
    list_type = pa.list_(pa.string())
    return make_struct_array(
        strict_terms=pa.array(
            [[term for term in terms if term not in weights] for terms in matches],
            list_type,
        ),
        soft_terms=pa.array(
            [[term for term in terms if term in weights] for terms in matches],
            list_type,
        ),
        soft_weight=pa.array(
            [sum(weights.get(term, 0.0) for term in terms) for terms in matches],
            pa.float64(),
        ),
    )


def _find_vocabulary_hits(url: Column, vocabulary: Vocabulary) -> Column:
    strict_terms = {term.lower() for term in vocabulary.strict}
    weights = {
        term.lower(): weight
        for term, weight in vocabulary.soft.items()
        if term.lower() not in strict_terms
    }
    automaton = ahocorasick.Automaton()
    for term in (*strict_terms, *weights):
        automaton.add_word(term, term)
    automaton.make_automaton()
    schema = "strict_terms array<string>, soft_terms array<string>, soft_weight double"
    return apply_text_udf(partial(_scan_urls, automaton, weights), schema, url)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    if invalid_rules := [rule for rule in rules if rule.verdict not in (ALLOW, BLOCK)]:
        raise ValueError(f"A rule must {ALLOW} or {BLOCK}: {invalid_rules}")
    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            len(rule.host + rule.path),
            len(rule.host),
            rule.verdict == BLOCK,
        ),
    )
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in reversed(sorted_rules)
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Vocabulary = SPAM_AND_ADULT,
    url_column: str = "url",
) -> DataFrame:
    """Add a ``verdict`` and supporting columns without a shuffle, overwriting columns with the same names.

    The supporting columns are ``host``, ``path``, the longest matching ``rule``, and the ``strict_terms``,
    ``soft_terms`` and ``soft_weight`` of the full percent-decoded URL. Rules take precedence over the vocabulary.
    Ties between rules of equal length go to the longer host, then to the block rule. A URL that is null or has
    no ``://`` gets an empty host and path.
    """
    temp_col = unused_column_name(pages_df, "address")
    host, path = (
        regexp_extract(temp_col, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    url_parts = {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
    parsed_df = pages_df.withColumn(temp_col, sanitize_text(url_column)).withColumns(
        url_parts
    )
    scanned_df = expand_struct(
        parsed_df, _find_vocabulary_hits(col(temp_col), vocabulary)
    ).drop(temp_col)

    meets_thresholds = (size("soft_terms") >= vocabulary.min_soft_terms) & (
        col("soft_weight") >= vocabulary.min_soft_weight
    )
    term_verdict = when((size("strict_terms") > 0) | meets_thresholds, BLOCK).otherwise(
        ALLOW
    )
    return expand_struct(scanned_df, _match_longest_rule(rules)).withColumn(
        "verdict", coalesce("verdict", term_verdict)
    )
