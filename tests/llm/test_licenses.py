"""Tests for sentence-based license detection. All copyright holders and years are fictional."""

from __future__ import annotations

import re
from string import ascii_lowercase, digits

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quietmerge.llm import queries
from quietmerge.llm.license_rules import COMMON_LICENSES, LicenseRule, LicenseRuleSet
from quietmerge.llm.licenses import scan_licenses
from tests.llm.corpora import by_id, make_corpus, make_text
from tests.support import assert_rows, get_physical_plan

BSD = """Copyright (c) 2001 Example Ltd. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
NON_ENDORSEMENT_CLAUSE = """3. Neither the name of Example Ltd nor the names of its contributors may be used
   to endorse or promote products derived from this software without prior written permission.
"""
WARRANTY_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'
)
MIT_GRANT = """ * Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software, to deal in it without restriction.
"""
MIT_NOTICE = (
    " * The above copyright notice and this permission notice shall be included.\n"
)
GNU = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""

CASES = {
    BSD + WARRANTY_DISCLAIMER: ["BSD-2-Clause"],
    BSD + NON_ENDORSEMENT_CLAUSE + WARRANTY_DISCLAIMER: ["BSD-3-Clause"],
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_NOTICE + MIT_GRANT: [],
    GNU.format("", "2"): ["GPL-2.0-or-later"],
    GNU.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
    GNU.format("Affero ", "3"): ["AGPL-3.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Released under GPLv2+": ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: GPL-3.0-or-later\nint x;": ["GPL-3.0-or-later"],
    "LICENCED UNDER THE APACHE LICENCE,\nVERSION 2.0": ["Apache-2.0"],
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "You may modify it under the GPL v3.": ["GPL-3.0-only"],
    "This file is subject to the\n * terms of the MPL 2.0.": ["MPL-2.0"],
    MIT_GRANT + 'It is provided by its authors "as is".': ["MIT-0"],
    BSD
    + "3. No name may be used to endorse or promote products derived from this software.": [
        "BSD-3-Clause"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "Licensed under MIT or Apache-2.0.": ["Apache-2.0", "MIT"],
    f"{make_text(5000, 0)}\nReleased under the MIT License.\n{make_text(9, 1)}. All rights reserved.": [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ],
    "This file is not licensed under the MIT License.": [],
    "They compared the MIT License with the Apache License 2.0.": [],
}


def test_detects_common_licenses():
    assert by_id(scan_licenses(make_corpus(CASES)), "licenses") == list(CASES.values())


@pytest.mark.parametrize("name", COMMON_LICENSES.sentences)
@settings(max_examples=15, deadline=None, derandomize=True)
@given(data=st.data())
def test_every_known_sentence_contains_a_keyword(name, data):
    pattern = COMMON_LICENSES.sentences[name]
    alphabet = f"{ascii_lowercase}{digits}. "
    # Removing negative lookarounds only broadens the pattern, and speeds up example generation.
    pattern = re.sub(r"\(\?<![^)]*\)|\(\?!.*", "", pattern)

    sentence = data.draw(st.from_regex(pattern, fullmatch=True, alphabet=alphabet))

    assert re.search(COMMON_LICENSES.keywords, sentence)


def test_earlier_rule_consumes_sentences_and_unknown_sentence_breaks_sequence():
    rule_set = LicenseRuleSet(
        "term",
        {"a": "term a", "b": "term b"},
        [LicenseRule("both", ["a", "b"]), LicenseRule("first", ["b?", "a"])],
    )
    docs = make_corpus(
        ["Term A. Chat. Term B.", "Term A. Term X. Term B.", "Term B! Term A!"]
    )

    assert_rows(
        scan_licenses(docs, rule_set).drop("text"),
        (0, ["both"], ["a", "b"], 0),
        (1, ["first"], ["a", "unknown", "b"], 1),
        (2, ["first"], ["b", "a"], 0),
    )


def test_license_query_matches_regex_search_without_python_udf_or_shuffle(
    spark, tables
):
    texts = by_id(queries.read_texts(spark, tables), "text")

    result = queries.document_licenses(spark, tables)

    license_pattern = re.compile(r"(?i)(licensed|released)\W+under|rights\W+reserved")
    has_license = [bool(license_pattern.search(text)) for text in texts]
    assert (
        any(has_license) and list(map(bool, by_id(result, "licenses"))) == has_license
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
