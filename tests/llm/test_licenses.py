import re
import textwrap
from re import _parser

import pytest

from shopstrata.llm.licenses.catalogue import DEFAULT_CATALOGUE
from shopstrata.llm.licenses.scan import scan_licenses
from tests.comparing import physical_plan
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    make_prose,
    with_conflicting_columns,
)

# Abridged licence texts with a fictional copyright holder.
BSD = [
    "Copyright (c) 2020 Example Inc. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
]
ADVERTISING = "3. All advertising materials mentioning features or use of this software must display a credit."
ENDORSEMENT = "No name may be used to endorse or promote products derived from this software without permission."
AS_IS = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to use it:"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} License "
    "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later "
    "version."
)


def as_block_comment(*sentences: str) -> str:
    return textwrap.fill(
        " ".join(sentences), 50, initial_indent="/* ", subsequent_indent=" * "
    )


CASES = {
    as_block_comment(*BSD, AS_IS): ["All-Rights-Reserved", "BSD-2-Clause"],
    as_block_comment(*BSD, ENDORSEMENT, AS_IS): ["All-Rights-Reserved", "BSD-3-Clause"],
    "\n\n".join([*BSD[1:], ADVERTISING, ENDORSEMENT]): ["BSD-4-Clause"],
    as_block_comment(BSD[1], BSD[3], BSD[2]): [],
    as_block_comment(MIT_GRANT, MIT_NOTICE, AS_IS): ["MIT"],
    as_block_comment(MIT_GRANT, AS_IS): ["MIT-0"],
    "\n\n".join([MIT_GRANT, "No right to sell it is given.", MIT_NOTICE]): [],
    as_block_comment(GNU.format("General Public", "2")): ["GPL-2.0-or-later"],
    as_block_comment(GNU.format("Lesser General Public", "2.1")): ["LGPL-2.1-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Released under GPLv2": ["GPL-2.0-only"],
    "SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    f"{make_prose(1, 50_000)} no stop\nLicensed under the Apache License, Version 2.0.\n{make_prose(2)}": [
        "Apache-2.0"
    ],
    "This code is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "RELEASED UNDER THE MIT LICENCE. Licensed under CC BY-NC 4.0. Released under the MIT License.": [
        "MIT",
        "CC-BY-NC-4.0",
    ],
    "It is licensed under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "All rights reserved.": ["All-Rights-Reserved"],
    "This is not licensed under the MIT License. I read the Apache License, Version 2.0 at MIT.": [],
    "Content is available under CC BY-NC-SA 3.0 unless otherwise noted.": [
        "CC-BY-NC-SA-3.0"
    ],
    "Published under the GNU GPL v3.": ["GPL-3.0-only"],
    "Published under the GNU GPL v3 or later.": ["GPL-3.0-or-later"],
    "This work is dedicated to the public domain.": ["Public-Domain"],
    "All rights reserved. Use is governed by the MPL 2.0.": [
        "All-Rights-Reserved",
        "MPL-2.0",
    ],
    "Released under GPLv2. It needs Python 3 or later.": ["GPL-2.0-only"],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return scan_licenses(
        with_conflicting_columns(
            documents(spark, [*enumerate(CASES), *edge_case_rows()])
        )
    )


def test_detects_licenses_from_sentence_sequences(scanned):
    rows = scanned.collect()
    assert [row.licenses for row in rows] == [
        *CASES.values(),
        *[[]] * len(edge_case_rows()),
    ]
    assert all(
        (row.license is None) == (not row.licenses) and row.row == "mine"
        for row in rows
    )
    assert rows[1].license == "BSD-3-Clause"
    assert rows[6].license_sentences == ["mit-grant", "unknown", "mit-notice"]


def expand_pattern(pattern: _parser.SubPattern) -> list[str]:
    """Generate strings covering every alternative of a parsed regex, with and without each optional part."""
    parts = []
    for opcode, value in pattern:
        match opcode.name:
            case "LITERAL":
                parts.append([chr(value)])
            case "IN":
                parts.append(
                    [
                        chr(member[0] if member_op.name == "RANGE" else member)
                        for member_op, member in value
                    ]
                )
            case "BRANCH":
                parts.append(
                    [text for branch in value[1] for text in expand_pattern(branch)]
                )
            case "MAX_REPEAT":
                parts.append(
                    [expand_pattern(value[2])[0] * value[0]]
                    if value[0]
                    else [*expand_pattern(value[2]), ""]
                )
            case other:
                assert other in ("AT", "ASSERT_NOT")
    defaults = [choices[0] for choices in parts]
    variants = (
        "".join([*defaults[:i], text, *defaults[i + 1 :]])
        for i, choices in enumerate(parts)
        for text in choices
    )
    return list(dict.fromkeys(variants)) or [""]


def test_recognises_every_catalogue_sentence_variant(spark):
    cases = [
        (name, re.sub(r"(?<=version)( ?)v(?=\d)", r"\1", text))
        for name, pattern in DEFAULT_CATALOGUE.sentences.items()
        for text in expand_pattern(_parser.parse(pattern))
    ]
    rows = scan_licenses(
        documents(spark, list(enumerate(text for _, text in cases)))
    ).collect()
    assert [
        case
        for case, row in zip(cases, rows, strict=True)
        if case[0] not in row.license_sentences
    ] == []


def test_only_sentences_with_keywords_are_marked_unknown(spark):
    docs = documents(
        spark, [(0, "Prices are subject to change."), (1, "Ask for permission first.")]
    )
    assert [row.license_sentences for row in scan_licenses(docs).collect()] == [
        [],
        ["unknown"],
    ]


def test_scan_uses_no_python_udfs_or_shuffles(spark, scanned):
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(scanned))
    assert scan_licenses(documents(spark, [])).collect() == []
