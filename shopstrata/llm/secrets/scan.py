"""Secret detection and redaction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    col,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from shopstrata.llm.columns import bound, pack_columns, prefix_scan
from shopstrata.llm.secrets.index import (
    find_candidates,
    posting_position_columns,
    build_trigram_postings,
)
from shopstrata.llm.secrets.rules import DEFAULT_RULES, SecretRule
from shopstrata.llm.secrets.trigrams import MATCH_ALL, build_trigram_query, trigrams_in
from shopstrata.operators.joins import lookup_join
from shopstrata.schema import quoted

MASK = "[REDACTED]"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``, an array of ``kind, start, end`` spans in code points, sorted by start and then by rule.

    Each rule runs only on its candidates from the index, or on all documents if its pattern has no required trigram.
    ``postings`` is the stored output of ``build_trigram_postings`` for these documents. If omitted, an index is built
    for the given rules.

    Null and empty texts have no secrets. Null and duplicate IDs are safe because each candidate is verified against
    its own text. Spans of different kinds may overlap. An existing ``secrets`` column is replaced.
    """
    return _scan_documents(docs.drop("secrets"), rules, postings).select(
        "row.*", "secrets"
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = MASK
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``mask``. Other text and columns are unchanged."""
    redacted_text = bound(
        col("secrets"), lambda spans: _mask_spans(col("row.text"), spans, mask)
    )
    columns = (
        redacted_text.alias(name) if name == "text" else f"row.{quoted(name)}"
        for name in docs.columns
    )
    return _scan_documents(docs, rules, None).select(*columns)


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    queries = {
        f"rule_{rule_index}": build_trigram_query(rule.pattern)
        for rule_index, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != MATCH_ALL
    }
    keyed_docs = docs.select(pack_columns(docs.columns), *posting_position_columns())
    if indexed_queries:
        trigrams = sorted(set().union(*map(trigrams_in, indexed_queries.values())))
        index = (
            build_trigram_postings(docs, trigrams)
            if postings is None
            else postings.filter(col("trigram").isin(trigrams))
        )
        keyed_docs = lookup_join(
            keyed_docs, find_candidates(index, indexed_queries), ["segment"], "left"
        )
    text, rule_spans = col("row.text"), []
    for rule_index, (name, rule) in enumerate(zip(queries, rules, strict=True)):
        is_candidate = (
            col(name).bitwiseAND(col("bit")) != 0
            if name in indexed_queries
            else lit(True)
        )
        rule_spans.append(
            when(
                is_candidate,
                when(
                    text.rlike(rule.pattern), _find_match_spans(text, rule, rule_index)
                ),
            )
        )
    sorted_spans = sort_array(flatten(array_compact(array(*rule_spans))))
    return keyed_docs.select(
        "row",
        transform(sorted_spans, lambda span: span.dropFields("rule")).alias("secrets"),
    )


def _find_match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Compute match spans from cumulative gap and match lengths, since Spark does not return each match's offset."""
    pattern = lit(rule.pattern)
    gaps_and_matches = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match["match"])
        fields = (
            start.alias("start"),
            lit(rule_index).alias("rule"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
        )
        return when(F.length(match["value"]) >= rule.min_length, struct(*fields))

    def build_spans(matches: Column) -> Column:
        lengths = transform(
            matches, lambda match: F.length(match["gap"]) + F.length(match["match"])
        )
        ends = F.slice(
            prefix_scan(lengths, lambda acc, length: acc + length), 2, size(matches)
        )
        return array_compact(zip_with(matches, ends, build_span))

    return bound(
        F.filter(gaps_and_matches, lambda match: match["match"].isNotNull()),
        build_spans,
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def redact_text(max_ends: Column) -> Column:
        def redact_span(span: Column, index: Column) -> Column:
            gap = text.substr(max_ends[index] + 1, span["start"] - max_ends[index])
            return when(span["start"] >= max_ends[index], concat(gap, lit(mask)))

        return concat(
            array_join(transform(spans, redact_span), ""),
            substr(text, element_at(max_ends, -1) + 1),
        )

    max_ends = prefix_scan(spans["end"], lambda acc, end: greatest(acc, end))
    return when(size(spans) > 0, bound(max_ends, redact_text)).otherwise(text)
