import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm.secrets.index import find_candidates, build_trigram_postings
from shopstrata.llm.secrets.rules import DEFAULT_RULES
from shopstrata.llm.secrets.scan import find_secrets, redact_secrets
from shopstrata.llm.secrets.trigrams import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.comparing import physical_plan, sorted_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    make_prose,
    with_conflicting_columns,
)

# All credentials in this file are fake.
FRAGMENTS = [
    *"password PassWd secret TOKEN api_key ApiKey toKen = : ' \" abc xyz-12 é 😀 İ AKIA AKIA1234 ".split(
        " "
    ),
    *(
        " ",
        "\n",
        "token=",
        "secret: ",
        "0123456789ab",
        "ABCDEFGHIJ012345",
        "ghp_" + "x" * 36,
        "xoxb-0000000000",
    ),
]
TEXTS = [
    *("".join(random.Random(seed).choices(FRAGMENTS, k=25)) for seed in range(400)),
    "token=token: abcdef",
    "a" * 23 + " " + "a" * 24,
    f"{make_prose(0, 30_000)} password = hunter2",
    "é token=0123456789abcdef01234567\n" * 700,
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
]
ROWS = [
    *enumerate(TEXTS, -200),
    *edge_case_rows(),
    (None, "token=nameless"),
    (0, "AKIA" + "X" * 16),
]
PATTERN_PARTS = (
    "ab c [aB] (?:ab|cd) (?:abc)? (?:ca)+ b* . c{2,4} (?:a|) | (?!ab)".split()
)

# Base rules with the length constraint moved out of the regex: (pattern, group to check, minimum group length).
PLAIN_FORMS = {"access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}


def expected_spans(text: str | None) -> list[tuple[int, int, str]]:
    spans = []
    for rule in DEFAULT_RULES:
        pattern, group, min_length = PLAIN_FORMS.get(
            rule.kind, (rule.pattern, rule.group, rule.min_length)
        )
        matches = re.finditer(pattern, text or "", re.ASCII)
        spans += [
            (*match.span(), rule.kind)
            for match in matches
            if len(match[group]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[0])


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(term, text) for term in query.terms
    )


def test_trigram_query_contains_required_trigrams():
    assert build_trigram_query(r"\bAKIA[A-Z0-9]+") == AllOf(("aki", "kia"))
    assert build_trigram_query("ab[cd]|x+yzw") == AnyOf((AnyOf(("abc", "abd")), "yzw"))
    assert build_trigram_query("abc.*(?:def)+(?:ghi)*") == AllOf(("abc", "def"))
    assert {
        build_trigram_query(pattern)
        for pattern in ("[0-9a-f]{24,}", "abc|d", "(?:abc)?", "[^x]bc", "éée")
    } == {MATCH_ALL}


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PATTERN_PARTS), max_size=6))
def test_trigram_query_has_no_false_negatives(parts):
    pattern = "".join(parts)
    text = "".join(
        random.Random(0).choices(["ab", "c", "cd", "B", "ca", "abc"], k=2000)
    )
    query = build_trigram_query(pattern)
    assert all(matches_query(query, match) for match in set(re.findall(pattern, text)))


def test_spans_match_full_scan_without_python_udfs(spark):
    findings = find_secrets(with_conflicting_columns(documents(spark, ROWS)))
    rows = findings.collect()
    assert [(row.doc_id, row.text) for row in rows] == ROWS and {
        row.bit for row in rows
    } == {"mine"}
    assert [list(map(tuple, row.secrets)) for row in rows] == [
        expected_spans(text) for _, text in ROWS
    ]
    assert len({span.kind for row in rows for span in row.secrets}) == 6
    assert not re.search(
        "Python|Arrow|Pandas",
        physical_plan(findings) + physical_plan(build_trigram_postings(findings)),
    )


def test_index_prunes_candidates_and_can_be_precomputed(spark):
    rows = [
        (0, "a TOKEN=abcdef"),
        (1, "tok ken"),
        (2, "ken oke tok"),
        (64, "no"),
        (-1, "token"),
    ]
    postings = build_trigram_postings(documents(spark, rows))
    assert sorted_rows(
        find_candidates(postings, {"hits": build_trigram_query("token")})
    ) == [(-1, -(2**63)), (0, 0b101)]
    findings = find_secrets(documents(spark, rows), postings=postings).collect()
    assert [len(row.secrets) for row in findings] == [1, 0, 0, 0, 0]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "none"])
def test_redaction_masks_every_span_and_nothing_else(spark, rows):
    def mask_spans(text):
        parts, last_end = [], 0
        for start, end, _ in expected_spans(text):
            parts += [text[last_end:start], "█"] if start >= last_end else []
            last_end = max(last_end, end)
        return text and "".join(parts) + text[last_end:]

    docs = with_conflicting_columns(documents(spark, rows))
    redacted = redact_secrets(docs, mask="█")
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.collect()] == [
        mask_spans(text) for _, text in rows
    ]
