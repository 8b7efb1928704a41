"""Tests for license detection on common notice formats. Copyright holders and years are fictional."""

import re

from selvedge.llm.license_rules import (
    CUES,
    FALLBACK_RULE,
    LICENSE_NAME_PATTERNS,
    OR_LATER_QUALIFIER,
    RULES,
    LICENSE_CLAUSE_PATTERNS,
)
from selvedge.llm.licenses import scan_licenses
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in it.
#
# The above copyright notice and this permission notice shall be included in all copies.{}
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD = """Copyright (c) 2001 Example Ltd. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.{}
 * THIS SOFTWARE IS PROVIDED BY THE AUTHORS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
GNU = """This is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later
version. You should have received a copy of the GNU General Public License."""
NOTICES = {
    MIT.format(""): ["MIT"],
    MIT.format(" Any redistribution needs a fee."): ["MIT-variant"],
    BSD.format(""): ["BSD-2-Clause"],
    BSD.format(
        " 3. No name may be used to endorse or promote products derived from this software."
    ): ["BSD-3-Clause"],
    GNU.format("", 2): ["GPL-2.0-or-later"],
    GNU.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
    GNU.format("Affero ", 3): ["AGPL-3.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Distributed under GPLv2+": ["GPL-2.0-or-later"],
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0. Ask for a copy.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "Name: tool\nLicence: BSD-3-Clause": ["BSD-3-Clause"],
    "The MIT License (MIT)\n\nCopyright 2020 Example": ["MIT"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 2.5 licence.": [
        "CC-BY-NC-SA-2.5"
    ],
    "Published under CC BY.": ["CC-BY"],
    "Released under CC0 1.0.": ["CC0-1.0"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "© 2020 Example. All Rights Reserved.": ["All-Rights-Reserved"],
    "This part is not licensed under the GPL.": [],
    "They studied at MIT and lost their driving licence. Apache helicopters need permission.": [],
}


def test_detects_common_license_notices(spark):
    scanned_df = scan_licenses(documents(spark, NOTICES))
    assert dict(collect_sorted_rows(scanned_df, "text", "licenses")) == NOTICES


def test_cue_prefilter_does_not_change_results(spark, monkeypatch):
    grants = [
        f"{verb} under"
        for verb in "Licensed Released Distributed Published Available Provided".split()
    ]
    grants += [
        "You may modify it under",
        "Governed by",
        "Covered by",
        "Subject to the terms of",
    ]
    base_cases = {f"{grant} MIT.": ["MIT"] for grant in grants} | {
        "Distributed under Apache 2.0.": ["Apache2"],
        "Available under BSD-3-Clause.": ["BSD3"],
        "Published under MPL 2.0.": ["MPL2"],
        "All rights reserved.": ["AllRightsReserved"],
        "It was placed in the public domain.": ["PublicDomain"],
        "Altered source versions must be plainly marked.": ["ZlibAltered"],
        "This is free and unencumbered software released to all.": ["UnlicenseRelease"],
        "You should have received a copy of the GNU text.": ["GNUCopy"],
        "Ask Creative Commons.": ["Unknown"],
        "Provided under GPL 2. Sooner or later the hill is covered by snow.": ["GPL2"],
    }
    expected = {
        text.replace(" ", separator): labels
        for text, labels in base_cases.items()
        for separator in (" ", "\n", "\r\n * ", "  ")
    }
    docs = documents(spark, [*expected, *NOTICES])
    rows_by_text = {row.text: row for row in scan_licenses(docs).collect()}
    assert {text: rows_by_text[text].license_sentences for text in expected} == expected
    assert rows_by_text["Distributed under Apache 2.0."].license == "Apache-2.0"
    monkeypatch.setattr(
        "selvedge.llm.licenses._has_cue",
        lambda lowercase_text: lowercase_text.isNotNull(),
    )
    assert {row.text: row for row in scan_licenses(docs).collect()} == rows_by_text


def test_every_clause_pattern_except_or_later_contains_cue():
    clauses_without_cue = [
        name
        for name, pattern in LICENSE_CLAUSE_PATTERNS.items()
        if not any(cue in pattern for cue in CUES)
    ]
    assert clauses_without_cue == [OR_LATER_QUALIFIER]


def test_preserves_sentence_order_and_selects_most_restrictive_license(spark):
    text = f"Released under the MIT License. {generate_text(1, 40_000)}. Ask about warranty. Art: licensed under CC BY-ND 3.0"
    (row,) = scan_licenses(documents(spark, [text])).collect()
    assert row.license_sentences == ["MIT", "Unknown", "CC-BY-ND3"]
    assert (row.license, row.category) == ("CC-BY-ND-3.0", "no-derivatives")


def test_edge_case_rows_have_no_license(spark):
    docs = with_clashing_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA), "license"
    )
    scanned_df = scan_licenses(docs)
    assert collect_sorted_rows(scanned_df, "license", "category", "licenses") == [
        ("none", "none", [])
    ] * len(make_edge_case_rows())
    assert (
        not re.search("Python|Arrow|Exchange", get_physical_plan(scanned_df))
        and scan_licenses(docs.limit(0)).isEmpty()
    )
    assert_input_columns_preserved(scanned_df)


def test_rules_reference_only_known_sentence_labels():
    label_pattern = re.compile(
        "|".join(
            [
                *(rf"{name}[\d.]*" for name in LICENSE_NAME_PATTERNS),
                *LICENSE_CLAUSE_PATTERNS,
            ]
        )
    )
    assert all(
        label_pattern.fullmatch(sentence)
        for rule in (*RULES, FALLBACK_RULE)
        for sentence in rule.sentences
    )
