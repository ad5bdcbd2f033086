"""Sentence patterns for well-known licences and notices, and the sequence rules that identify each licence."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseCatalogue:
    """Keywords, sentence patterns and matching rules used by the licence scanner.

    ``keywords`` are lower-case substrings of single words that flag an unrecognised sentence as licence-related.
    ``sentences`` maps a sentence ID to a regex that is searched for in the normalised sentence: lower case, with
    ``license`` and ``version`` spelled that way, and each run of characters other than ASCII letters and digits
    replaced by a single space.
    ``rules`` pairs a licence with its sequence of sentence IDs, where ``?`` marks an optional one. Rules are applied in
    order and consume the sentences they match, so a licence must be listed before any licence that it contains.
    """

    keywords: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[tuple[str, str], ...]

    @property
    def any_sentence(self) -> str:
        """A regex matching any pattern in ``sentences``. The common grant prefix is factored out and tried once."""
        patterns = (
            _ANY_GRANT_PATTERN if pattern in _GRANT_PATTERNS.values() else pattern
            for pattern in self.sentences.values()
        )
        return "|".join(f"(?:{pattern})" for pattern in dict.fromkeys(patterns))


_KEYWORDS = (
    "licen",
    "right",
    "permi",
    "warrant",
    "liab",
    "distribut",
    "releas",
    "endors",
    "advertis",
    "misrepresent",
)

# Clauses from full licence texts and standard headers, each matched by a distinctive phrase.
_CLAUSE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice shall be included in all copies",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc-notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "unlicense-grant": "free and unencumbered software released into the public domain",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    # Require a licence version number, or "needs Python 3 or later" would turn the preceding grant into "-or-later".
    "later-version": (
        "(?:at your option|or) any later version"
        "|(?:[al]?gpl|license|foundation|either|or)(?: version)? ?v?[123](?: [01])? or later"
    ),
    "as-is": "is provided (?:by [a-z0-9 ]{1,80} )?as is|is distributed on an as is basis",
    "no-warranty": "in the hope that it will be useful but without any warranty",
    "no-liability": "in no event (?:shall|will) [a-z0-9 ]{1,120} be (?:held )?liable",
    "public-domain": "(?:released (?:in)?to|dedicated to) the public domain",
    "rights-reserved": "all rights reserved",
}

# Phrases that grant a licence, as opposed to just mentioning one.
_GRANT_PREFIX = (
    "(?:(?<!not )(?<!never )(?<!no longer )"
    "(?:licensed|released|distributed|published|available|provided|modify it) (?:to you )?under"
    "|subject to|governed by|license identifier|license)"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)

# Name variants of the licences that can be identified from a single sentence.
_NAME_PATTERNS = {
    "Apache-2.0": "apache(?: software)?(?: license)?(?: version)? 2",
    "MIT": "mit(?: license|$| copyright)",
    "ISC": "isc",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "MPL-2.0": "(?:mozilla public license|mpl)(?: version)? 2",
    "EPL-2.0": "(?:eclipse public license|epl)(?: version)? 2",
    "BSL-1.0": "(?:boost software license|bsl)(?: version)? 1 0",
    "Unlicense": "unlicense",
    "CC0-1.0": "(?:cc0|creative commons (?:cc0|zero))",
}

# Name pattern and versions of each GNU licence family.
_GNU_FAMILIES = {
    "AGPL": ("(?:affero general public license|agpl)", ("3.0",)),
    "LGPL": (
        "(?:(?:lesser|library) general public license|lgpl)",
        ("2.0", "2.1", "3.0"),
    ),
    "GPL": ("(?:general public license|gpl)", ("2.0", "3.0")),
}
_GNU_VERSION_PREFIX = (
    "(?: as published by the free software foundation)?(?: either)?(?: version)? ?v?"
)

# Creative Commons conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"{major}(?! [1-9](?: |$))" if minor == "0" else f"{major} {minor}"


def _cc_conditions_pattern(variant: str) -> str:
    return " ".join(_CC_CONDITIONS[condition] for condition in variant.split("-"))


_GNU_NAME_PATTERNS = {
    f"{family}-{version}": f"(?:gnu )?{name_pattern}{_GNU_VERSION_PREFIX}{_version_pattern(version)}"
    for family, (name_pattern, versions) in _GNU_FAMILIES.items()
    for version in versions
}
_CC_NAME_PATTERNS = {
    f"CC-{variant}-{version}": f"(?:cc|creative commons) {_cc_conditions_pattern(variant)} (?:license )?(?:version )?{_version_pattern(version)}"
    for variant in _CC_LICENSES
    for version in _CC_VERSIONS
}

_ALL_NAME_PATTERNS = _NAME_PATTERNS | _GNU_NAME_PATTERNS | _CC_NAME_PATTERNS
_GRANT_PATTERNS = {
    f"under-{name}": _GRANT_PREFIX + pattern
    for name, pattern in _ALL_NAME_PATTERNS.items()
}
_ANY_GRANT_PATTERN = f"{_GRANT_PREFIX}(?:{'|'.join(_ALL_NAME_PATTERNS.values())})"

# Rules for full licence texts. Each must come before the shorter licences that it contains.
_TEXT_RULES = (
    (
        "BSD-4-Clause",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement as-is? no-liability?",
    ),
    (
        "BSD-3-Clause",
        "bsd-grant bsd-source bsd-binary bsd-endorsement as-is? no-liability?",
    ),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary as-is? no-liability?"),
    ("MIT", "mit-grant mit-notice as-is? no-liability?"),
    ("MIT-0", "mit-grant as-is no-liability?"),
    ("BSL-1.0", "boost-grant"),
    ("ISC", "isc-grant isc-notice as-is? no-liability?"),
    ("0BSD", "isc-grant as-is no-liability?"),
    ("Zlib", "as-is? no-liability? zlib-grant zlib-origin"),
    ("Unlicense", "unlicense-grant public-domain"),
    ("Apache-2.0", "under-Apache-2.0 apache-compliance apache-copy? as-is?"),
)

DEFAULT_CATALOGUE = LicenseCatalogue(
    keywords=_KEYWORDS,
    sentences=_CLAUSE_PATTERNS | _GRANT_PATTERNS,
    rules=(
        *_TEXT_RULES,
        *(
            (f"{name}-or-later", f"under-{name} later-version no-warranty?")
            for name in _GNU_NAME_PATTERNS
        ),
        *(
            (f"{name}-only", f"under-{name} no-warranty?")
            for name in _GNU_NAME_PATTERNS
        ),
        *((name, f"under-{name}") for name in _NAME_PATTERNS | _CC_NAME_PATTERNS),
        ("Public-Domain", "public-domain"),
        ("All-Rights-Reserved", "rights-reserved"),
    ),
)
