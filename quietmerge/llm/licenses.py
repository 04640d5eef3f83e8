"""Detect the licences declared in documents, using only built-in functions and no shuffle.

Uses the sentence-matching method of German et al., "A Sentence-Matching Method for Automatic
License Identification of Source Code Files" (2010). Legal sentences are normalised and replaced by
the identifiers of known sentences, and ordered rules then match licences against that sequence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quietmerge.llm.corpus import (
    with_columns_computed_once,
    let,
    unpack_row,
    text_or_empty,
    with_packed_row,
)
from quietmerge.llm.license_rules import COMMON_LICENSES, LicenseRule, LicenseRuleSet

UNKNOWN = "unknown"

# A single line break does not end a sentence, since licence texts are wrapped inside comments.
SENTENCE_END = r"(?<=[.!?])(?<!\b[vV]\.)\s+|\n[ \t\r*#/;-]*\n"

# Regex replacements that normalise a lower-case sentence, applied in order.
NORMALIZATION_RULES = (
    ("licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"(?:\bversion|\bv\.?|(?<=gpl)v?)\s*(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r" version (?=\d)", " "),
)


def scan_licenses(
    docs: DataFrame, rule_set: LicenseRuleSet = COMMON_LICENSES
) -> DataFrame:
    """Scan the full ``text`` of every row for licences, regardless of its id or length.

    Adds these columns, which replace input columns of the same names:

    - ``licenses``: the distinct licences declared, in order of appearance.
    - ``sentence_ids``: the identifier of every legal sentence in order, as supporting evidence.
    - ``n_unknown``: the number of those sentences that are ``unknown`` and merit manual review.

    A null or empty text gives empty lists, duplicate rows get identical results, and empty input
    returns no rows. Earlier rules take precedence. Merely mentioning a licence does not declare it.
    """
    rows = with_packed_row(docs, text=text_or_empty())
    scanned = with_columns_computed_once(
        rows, sentence_ids=_extract_sentence_ids(F.col("text"), rule_set)
    )
    ids = F.col("sentence_ids")
    return unpack_row(
        scanned,
        licenses=_apply_rules(ids, rule_set),
        sentence_ids=ids,
        n_unknown=F.size(
            F.filter(ids, lambda sentence_id: sentence_id == UNKNOWN)
        ).cast("long"),
    )


def _extract_sentence_ids(text: Column, rule_set: LicenseRuleSet) -> Column:
    keywords = f"(?i){rule_set.keywords}"
    legal_sentences = F.filter(
        F.split(text, SENTENCE_END), lambda sentence: sentence.rlike(keywords)
    )
    ids = F.transform(
        F.transform(legal_sentences, _normalize_sentence),
        lambda sentence: _match_known_sentences(sentence, rule_set),
    )
    return F.when(text.rlike(keywords), F.flatten(ids)).otherwise(F.array())


def _normalize_sentence(sentence: Column) -> Column:
    sentence = F.lower(sentence)
    for pattern, replacement in NORMALIZATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _match_known_sentences(sentence: Column, rule_set: LicenseRuleSet) -> Column:
    """Return the matching sentence ids in order. Several can match if a full stop is missing."""
    match_positions = [
        F.struct(
            F.regexp_instr(sentence, F.lit(f"(?<![^ ])(?:{pattern})(?![^ ])")).alias(
                "at"
            ),
            F.lit(sentence_id).alias("name"),
        )
        for sentence_id, pattern in rule_set.sentences.items()
    ]
    matched_ids = F.sort_array(
        F.filter(F.array(*match_positions), lambda match: match["at"] > 0)
    )["name"]
    return let(
        matched_ids,
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit(UNKNOWN))),
    )


def _apply_rules(ids: Column, rule_set: LicenseRuleSet) -> Column:
    """Extract licences by encoding ids as ``<a><b>`` and replacing rule matches with ``[licence]``."""
    sequence = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    for rule in rule_set.rules:
        sequence = F.regexp_replace(
            sequence, _sequence_pattern(rule), f"[{rule.license}]"
        )
    licenses = F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.*?)\]")))
    return F.when(F.size(ids) > 0, licenses).otherwise(F.array())


def _sequence_pattern(rule: LicenseRule) -> str:
    return "".join(
        (
            f"(?:<{re.escape(sentence_id[:-1])}>)?"
            if sentence_id.endswith("?")
            else f"<{re.escape(sentence_id)}>"
        )
        for sentence_id in rule.sentences
    )
