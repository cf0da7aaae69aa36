"""Tests for license scanning against brute-force containment of every template in every text."""

import pytest
import regex

from deskmill.llm import licenses
from deskmill.llm.license_notices import NOTICES
from deskmill.llm.licenses import LicenseScanner
from deskmill.llm.queries import license_notices
from tests.llm.corpus import (
    assert_native_plan,
    create_documents_df,
    read_fixture_rows,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

MATCH_COLUMNS = ("doc_id", "license", "containment")
# The original UC Berkeley BSD text, which names a different copyright holder than the templates.
BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
NO_ENDORSEMENT_CLAUSE = """
3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
ADVERTISING_CLAUSE = """
* All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by the University of California, Berkeley and its contributors.
"""


def tokenize(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def shingles(text):
    words = tokenize(text)
    return set(zip(words, words[1:], words[2:]))


def spaced(text):
    return f" {' '.join(tokenize(text))} "


def has_key_phrases(template, normalized_text):
    """Check that the marked phrases occur in order, separated by at most twice as many words as in the template."""
    parts, match_ends = regex.split(r"\{\{|\}\}", template), None
    for gap_text, phrase in zip(parts[::2], parts[1::2]):
        max_gap, spans = 2 * len(tokenize(gap_text)), (
            match.span() for match in regex.finditer(spaced(phrase), normalized_text)
        )
        match_ends = [
            stop - 1
            for start, stop in spans
            if match_ends is None
            or any(
                end <= start and normalized_text.count(" ", end, start) <= max_gap
                for end in match_ends
            )
        ]
    return match_ends != []


def reference_scan(rows):
    best_scores = {}
    templates = [(name, shingles(template), template) for name, template in NOTICES]
    for doc_id, text, *_ in rows:
        doc_shingles = shingles(text)
        normalized_text = spaced(text)
        for name, template_shingles, template in templates:
            containment = len(template_shingles & doc_shingles) / len(template_shingles)
            if containment >= LicenseScanner.min_containment and has_key_phrases(
                template, normalized_text
            ):
                best_scores[doc_id, name] = max(
                    best_scores.get((doc_id, name), 0), containment
                )
    return sort_rows((*key, containment) for key, containment in best_scores.items())


@pytest.mark.parametrize("band_rows", [1, 2])
def test_detects_every_notice_at_every_alignment_and_after_an_edit(spark, band_rows):
    texts = [
        f"{generate_text(1, prefix_words)} {template.upper()}\n{generate_text(2, suffix_words)}"
        for _, template in NOTICES
        for prefix_words in range(8)
        for suffix_words in (0, 20)
    ]
    for _, template in NOTICES:
        words = template.split()
        texts.append(
            " ".join(
                [
                    generate_text(3, 30),
                    *words[: len(words) // 2],
                    "edited",
                    *words[len(words) // 2 + 1 :],
                ]
            )
        )
    rows = list(enumerate(texts))
    matches_df = LicenseScanner(band_rows=band_rows).find(
        create_documents_df(spark, rows)
    )
    assert_native_plan(matches_df)
    assert collect_sorted(matches_df, *MATCH_COLUMNS) == reference_scan(rows)
    assert any(containment < 1 for *_, containment in reference_scan(rows))


def test_notice_does_not_match_related_licenses():
    assert [
        row[:2]
        for row in reference_scan(enumerate(template for _, template in NOTICES))
    ] == sort_rows(enumerate(name for name, _ in NOTICES))


def test_standard_gnu_header_matches_only_its_own_license(spark):
    def build_header(variant, grant):
        return f"""# Frobnicate is free software: you can redistribute it and/or modify
            # it under the terms of the GNU {variant} General Public License as published by
            # the Free Software Foundation; {grant}.
            #
            # You should have received a copy of the GNU {variant} General Public License along with this program.
            """

    grants = [
        "either version %s of the License, or\n# (at your option) any later version",
        "either version %s, or (at your option) any later version",
        "version %s of the License",
        "version %s",
        "only version %s of the License",
    ]
    variants = {
        "GPL-2.0": ("", 2),
        "GPL-3.0": ("", 3),
        "LGPL-2.1": ("Lesser", 2.1),
        "LGPL-3.0": ("Lesser", 3),
    }
    variants["AGPL-3.0"] = ("Affero", 3)
    cases = [
        (build_header(variant, grant % version), [name])
        for name, (variant, version) in variants.items()
        for grant in grants
    ]
    cases.append(
        (
            build_header("", grants[0] % 2) + build_header("Lesser", grants[0] % 3),
            ["GPL-2.0", "LGPL-3.0"],
        )
    )
    cases += [
        (build_header("", grants[0] % 1), []),
        (build_header("", grants[0] % 30), []),
    ]
    matches_df = LicenseScanner().find(
        create_documents_df(spark, list(enumerate(text for text, _ in cases)))
    )
    expected = sort_rows(
        (doc_id, name) for doc_id, (_, names) in enumerate(cases) for name in names
    )
    assert collect_sorted(matches_df, "doc_id", "license") == expected


def test_real_world_notices_match_only_their_own_licenses(spark):
    cases = {
        BSD % "": ["BSD-2-Clause"],
        BSD % NO_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
        BSD % (ADVERTISING_CLAUSE + NO_ENDORSEMENT_CLAUSE): ["BSD-4-Clause"],
        BSD % NO_ENDORSEMENT_CLAUSE + BSD % "": ["BSD-2-Clause", "BSD-3-Clause"],
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main;": ["GPL-2.0"],
        "# SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
        "<!-- SPDX-License-Identifier: CC-BY-NC-SA-4.0 -->": ["CC-BY-NC-SA-4.0"],
        "    Apache License\n  Version 2.0, January 2004\n\nTERMS AND CONDITIONS FOR USE": [
            "Apache-2.0"
        ],
        "Text is available under the Creative Commons Attribution-ShareAlike License 4.0;": [
            "CC-BY-SA-4.0"
        ],
        "licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License": [
            "CC-BY-NC-3.0"
        ],
        "Photo: a friend (CC BY-NC 3.0)": ["CC-BY-NC-3.0"],
        '<a href="https://creativecommons.org/licenses/by-nd/2.5/">': ["CC-BY-ND-2.5"],
        "Use it under the MIT license or the Apache License (Version 2.0).": [
            "Apache-2.0",
            "MIT",
        ],
        "Creative Commons wrote version 4.0 at MIT, under a driving license.": [],
    }
    matches_df = LicenseScanner().find(
        create_documents_df(spark, list(enumerate(cases)))
    )
    expected = sort_rows(
        (doc_id, name) for doc_id, names in enumerate(cases.values()) for name in names
    )
    assert collect_sorted(matches_df, "doc_id", "license") == expected


def test_handles_edge_case_rows_with_multiple_template_batches(spark, monkeypatch):
    monkeypatch.setattr(
        licenses,
        "_MAX_BROADCAST_CHARACTERS",
        sum(len(template) for _, template in NOTICES) // 3,
    )
    notice = "Released under the MIT License."
    rows = edge_case_rows() + [
        (1, f"{generate_text(1, 60_000)} {notice}"),
        (None, notice),
        (2, notice),
        (2, notice),
    ]
    rows.append((3, "All rights reserved. " * 2000))
    matches = collect_sorted(
        LicenseScanner().find(
            with_conflicting_columns(create_documents_df(spark, rows))
        )
    )
    assert sort_rows(row[:3] for row in matches) == reference_scan(rows)
    assert [
        abs(near_word - 60_000) < 12 for doc_id, *_, near_word in matches if doc_id == 1
    ] == [True]


def test_band_count_meets_target_recall_for_least_similar_window():
    scanner = LicenseScanner(recall=0.999, stride=6)
    assert (
        (1 - 1 / 12) ** scanner.bands(1)
        <= 0.001
        < (1 - 1 / 12) ** (scanner.bands(1) - 1)
    )
    assert scanner.bands(6) < scanner.bands(2) < scanner.bands(1)


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        LicenseScanner([("MIT", "MIT License")]).find(create_documents_df(spark, []))


def test_empty_input(spark):
    assert collect_sorted(LicenseScanner().find(create_documents_df(spark, []))) == []


def test_query_matches_reference_on_fixture_documents(spark, data_dir):
    expected = reference_scan(
        (row["doc_id"], row["text"]) for row in read_fixture_rows(data_dir, "documents")
    )
    assert (
        expected
        and collect_sorted(
            license_notices(spark, str(data_dir / "sf0.01")), *MATCH_COLUMNS
        )
        == expected
    )
