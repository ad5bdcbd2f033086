"""Licence detection: split text into sentences, map them to IDs, and match the ID sequence against rules."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from shopstrata.llm.columns import bound, pack_columns
from shopstrata.llm.licenses.catalogue import DEFAULT_CATALOGUE, LicenseCatalogue

UNKNOWN = "unknown"
RESULT_COLUMNS = ("license", "licenses", "license_sentences")

# A sentence ends at terminal punctuation (except after an abbreviation), or at a line that is blank apart from
# comment markers.
_SENTENCE_END = (
    r"[.!?](?<!\b(?i:v|ver|inc|ltd|co|corp|e\.g|i\.e)\.)\s|\n[\t\r */#;-]*\n"
)


def scan_licenses(
    docs: DataFrame, catalogue: LicenseCatalogue = DEFAULT_CATALOGUE
) -> DataFrame:
    """Add the licences detected in each document's full text. This is a projection and needs no shuffle.

    ``license_sentences`` lists the IDs of the licence-related sentences in order, with ``unknown`` for any that are
    not in the catalogue. An unknown sentence breaks a rule's sequence, so a licence with an added clause is not
    mistaken for the original. ``licenses`` lists the distinct licences in order of appearance. ``license`` is the
    one whose rule is listed first in the catalogue, so a grant takes precedence over "all rights reserved".

    If no licence is found, as for null and empty texts, ``license`` is null and ``licenses`` is empty. Rows are
    processed independently. Existing columns with these three names are overwritten.
    """
    findings = bound(
        _extract_sentence_ids(col("text"), catalogue),
        lambda sentence_ids: _match_license_rules(sentence_ids, catalogue),
    )
    scanned_df = docs.select(
        pack_columns(docs.drop(*RESULT_COLUMNS).columns), inline(array(findings))
    )
    return scanned_df.select("row.*", *RESULT_COLUMNS)


def _mentions_licensing(text: Column, catalogue: LicenseCatalogue) -> Column:
    return bound(
        lower(text),
        lambda lowercased: reduce(or_, map(lowercased.contains, catalogue.keywords)),
    )


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = trim(regexp_replace(lower(sentence), "[^a-z0-9]+", " "))
    return regexp_replace(
        regexp_replace(cleaned, "licenc", "licens"), r"\b(?:ver|v) ?(?=\d)", "version "
    )


def _extract_sentence_ids(text: Column, catalogue: LicenseCatalogue) -> Column:
    """Return the IDs of the licence-related sentences in order of appearance.

    Unpunctuated lines merge into one sentence, so a sentence may yield several IDs. Every sentence is matched against
    the catalogue. Keywords only decide whether an unmatched sentence is reported as ``unknown``.
    """

    def match_patterns(normalised: Column) -> Column:
        positions = (
            struct(
                regexp_instr(normalised, lit(rf"\b(?:{pattern})\b")).alias("place"),
                lit(name).alias("name"),
            )
            for name, pattern in catalogue.sentences.items()
        )
        matched_ids = sort_array(
            F.filter(array(*positions), lambda match: match["place"] > 0)
        )["name"]
        return when(
            normalised.rlike(rf"\b(?:{catalogue.any_sentence})\b"), matched_ids
        ).otherwise(array())

    def classify_sentence(sentence: Column, normalised: Column) -> Column:
        is_license_term = _mentions_licensing(sentence, catalogue) & ~normalised.rlike(
            r"\bcopyright (?:c )?\d{4}\b"
        )
        return bound(
            match_patterns(normalised),
            lambda ids: when(
                (size(ids) == 0) & is_license_term, lit([UNKNOWN])
            ).otherwise(ids),
        )

    def normalise_and_classify(sentence: Column) -> Column:
        return bound(
            _normalise_sentence(sentence),
            lambda normalised: classify_sentence(sentence, normalised),
        )

    return flatten(
        transform(split(coalesce(text, lit("")), _SENTENCE_END), normalise_and_classify)
    )


def _match_license_rules(sentence_ids: Column, catalogue: LicenseCatalogue) -> Column:
    """Match licences by serialising the IDs as ``<a><b>`` and replacing each rule's matches with ``[rule index]``."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for rule_index, (_, rule) in enumerate(catalogue.rules):
        sequence = regexp_replace(sequence, _sequence_pattern(rule), f"[{rule_index}]")
    matched = when(
        size(sentence_ids) > 0, regexp_extract_all(sequence, lit(r"\[(\d+)\]"))
    ).otherwise(array())
    license_names = lit([name for name, _ in catalogue.rules])
    return bound(
        matched.cast("array<int>"),
        lambda rule_indices: struct(
            license_names[array_min(rule_indices)].alias("license"),
            array_distinct(
                transform(rule_indices, lambda index: license_names[index])
            ).alias("licenses"),
            sentence_ids.alias("license_sentences"),
        ),
    )


def _sequence_pattern(rule: str) -> str:
    return "".join(
        f"(?:<{re.escape(token.rstrip('?'))}>){'?' * token.endswith('?')}"
        for token in rule.split()
    )
