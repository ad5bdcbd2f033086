"""Small synthetic corpora for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopstrata.runtime import create_small_dataframe

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Column names that the operators use themselves and that could collide with input columns.
CONFLICTING_COLUMNS = (
    "row draw bucket count copy first size label cell start shard slot score fingerprint root segment bit secrets "
    "license licenses token_ids decoded n_words kept payload digest original id vector vertex owner"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ßa ño çe".split()
_WORDS = [
    "".join(random.Random(seed).choices(_SYLLABLES, k=1 + seed % 4))
    for seed in range(3000)
]


def make_prose(seed: int, num_words: int = 120) -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(str(seed))
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return "".join(
        word + sep
        for word, sep in zip(rng.choices(_WORDS, k=num_words), separators, strict=True)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003space and \x00 nul \x1c \u0085",
    "İSTANBUL ΟΔΟΣ e\u0301 😀😀 漢字 ﬁ",
    "line\nline\n\n \n \nline\r\nline",
    "a b c a b c a b",
    "x" * 70_000,
    make_prose(-1, 70_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return ``doc_id, text`` rows: the edge-case texts, a duplicate row, a duplicate id, null ids and extreme ids."""
    extra_rows = [
        (first_id + 3, "one"),
        (first_id + 3, make_prose(-2)),
        (None, make_prose(-3)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *extra_rows,
        (-(2**63), make_prose(-4)),
        (2**63 - 1, make_prose(-5)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ``doc_id, text`` and an optional ``source``."""
    full_rows = (
        (doc_id, text, None, *(source or [None]), text and len(text) or 0)
        for doc_id, text, *source in rows
    )
    return create_small_dataframe(spark, full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def row_multiset(data: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each distinct row."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(tuple(row.values()) for row in table.to_pylist())
