"""Sentence patterns and matching rules for licence detection.

Sentence patterns are matched against normalised sentences: lower case, single spaces, no
punctuation, ``license`` in American spelling, and versions as bare numbers without a final ``.0``.
Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A sequence of consecutive ``sentences`` that identifies ``license``.

    A sentence identifier that ends in ``?`` is optional.
    """

    license: str
    sentences: Sequence[str]


@dataclass(frozen=True)
class LicenseRuleSet:
    """The patterns and rules used by a licence scan.

    Attributes:
        keywords: A case-insensitive pattern that every legal sentence contains.
        sentences: The pattern of each known sentence, by identifier.
        rules: Applied in order. A sentence consumed by one rule cannot match a later rule.
    """

    keywords: str
    sentences: Mapping[str, str]
    rules: Sequence[LicenseRule]


# Keywords are matched before normalisation, so a space stands for any separator between words.
_KEYWORDS = (
    r"licen[cs]|copyright|reserved|permission|distribut|warrant|liable|advertising"
    r"|released|(published|available|provided|modify it) under|subject to the terms of"
    r"|endorse or promote|provided(?=[\W_])[\s\S]*?[\W_]as is(?![a-z])"
).replace(" ", r"[\W_]+")

# The distinctive phrase of each sentence in the common licence texts and file headers.
_TEXT_SENTENCES = {
    "all_rights_reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice (.* )?shall be included",
    "isc_grant": "permission to use copy modify and (or )?distribute this software for any purpose "
    "with or without fee is hereby granted provided",
    "zero_clause_grant": "distribute this software for any purpose with or without fee is hereby "
    "granted$",
    "boost_grant": "permission is hereby granted free of charge to any person or organization",
    "bsd_grant": "redistribution and use in source and binary forms (.* )?are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including "
    "commercial applications",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "gnu_no_warranty": "distributed in the hope that it will be useful but without any warranty",
    "as_is": "(provided|distributed) (.* )?as is",
    "no_liability": "in no event (shall|will) .* liable",
}

# Grant phrases that precede a licence name in the same sentence.
_GRANT = (
    "(?<!not )(?<!not be )(?<!never )(?<!no longer )(?<!n t )"
    "((licensed|licenses this file to you|released|distributed|published|available|provided"
    "|modify it) under|subject to the terms of|license identifier|^license)"
)

_GNU_NAMES = {
    "GPL": "(?<!lesser )(?<!library )(?<!affero )(general public license|gpl)",
    "LGPL": "((lesser|library) (general public license|gpl)|lgpl)",
    "AGPL": "(affero (general public license|gpl)|agpl)",
    "GFDL": "(free documentation license|gfdl)",
}
_GNU_VERSIONS = {
    "GPL": ("2.0", "3.0"),
    "LGPL": ("2.0", "2.1", "3.0"),
    "AGPL": ("3.0",),
    "GFDL": ("1.2", "1.3"),
}
_GNU_PUBLISHER = "( as published by the free software foundation)?( either)?"
_GNU_LATER = "( of the license)? or (at your option )?(any )?later"

_CC_TERMS = {
    "BY": "(by|attribution)",
    "NC": "(nc|non ?commercial)",
    "ND": "(nd|no ?deriv(ative)?s)",
    "SA": "(sa|share ?alike)",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_OTHER_NAMES = {
    "MIT": "mit",
    "ISC": "isc",
    "Apache-2.0": "apache( software)?( license)? 2",
    "BSD-2-Clause": "(bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": "(bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BSL-1.0": "(boost software license|bsl 1)",
    "MPL-2.0": "(mozilla public license|mpl) 2",
    "EPL-1.0": "(eclipse public license|epl) 1",
    "EPL-2.0": "(eclipse public license|epl) 2",
    "CC0-1.0": "(cc0|creative commons zero)",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.")


def _build_license_name_patterns() -> dict[str, str]:
    """Return the pattern that matches each licence's name, keyed by SPDX identifier."""
    patterns = dict(_OTHER_NAMES)
    for family, versions in _GNU_VERSIONS.items():
        for version in versions:
            pattern = (
                f"{_GNU_NAMES[family]}{_GNU_PUBLISHER} {_version_pattern(version)}"
            )
            patterns[f"{family}-{version}-only"] = f"{pattern}(?!{_GNU_LATER})"
            patterns[f"{family}-{version}-or-later"] = f"{pattern}{_GNU_LATER}"
    for variant in _CC_VARIANTS:
        terms = " ".join(_CC_TERMS[term] for term in variant.split("-"))
        for version in _CC_VERSIONS:
            pattern = (
                f"(cc|creative commons) {terms}( license)? {_version_pattern(version)}"
            )
            patterns[f"CC-{variant}-{version}"] = pattern
    return patterns


_GRANT_SENTENCES = {
    f"under_{spdx}": f"{_GRANT}( [^ ]+){{0,12}}? {pattern}"
    for spdx, pattern in _build_license_name_patterns().items()
}

_BSD = ("bsd_grant", "bsd_source", "bsd_binary")
_RESERVED = "all_rights_reserved?"

# "All rights reserved" is reported as its own licence only if no grant directly follows it.
COMMON_LICENSES = LicenseRuleSet(
    keywords=_KEYWORDS,
    sentences=_TEXT_SENTENCES | _GRANT_SENTENCES,
    rules=(
        LicenseRule(
            "BSD-4-Clause", (_RESERVED, *_BSD, "bsd_advertising", "bsd_endorsement")
        ),
        LicenseRule("BSD-3-Clause", (_RESERVED, *_BSD, "bsd_endorsement")),
        LicenseRule("BSD-2-Clause", (_RESERVED, *_BSD, "as_is")),
        LicenseRule("MIT", (_RESERVED, "mit_grant", "mit_notice")),
        LicenseRule("MIT-0", (_RESERVED, "mit_grant", "as_is")),
        LicenseRule("ISC", (_RESERVED, "isc_grant", "as_is")),
        LicenseRule("0BSD", (_RESERVED, "zero_clause_grant", "as_is")),
        LicenseRule("BSL-1.0", (_RESERVED, "boost_grant")),
        LicenseRule("Zlib", (_RESERVED, "as_is", "no_liability", "zlib_grant")),
        LicenseRule("Unlicense", ("unlicense_grant",)),
        *(
            LicenseRule(sentence_id.removeprefix("under_"), (_RESERVED, sentence_id))
            for sentence_id in _GRANT_SENTENCES
        ),
        LicenseRule("LicenseRef-All-Rights-Reserved", ("all_rights_reserved",)),
    ),
)
