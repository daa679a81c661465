"""Tests for detecting license notices embedded in synthetic text."""

import textwrap
from itertools import combinations

import pyarrow as pa
import pytest

from demandlake.llm import queries
from demandlake.llm.license_notices import TEMPLATES, LicenseTemplate
from demandlake.llm.licenses import LicenseScanner, ScanSettings, scan_licenses
from tests.llm.corpus import (
    documents,
    prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LONGEST_TEMPLATES = {
    license: text
    for license, text in sorted(TEMPLATES, key=lambda template: len(template.text))
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License notices present in the test corpus.
CORPUS_NOTICES = {
    "Apache-2.0": "under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "under CC BY-NC 4.0",
    "GPL-3.0": "under the GNU General Public License, version 3",
    ALL_RIGHTS_RESERVED: "All rights reserved",
    "MIT": "under the MIT License",
}


def licenses_in(text: str) -> list[str]:
    return [notice.license for notice in LicenseScanner().scan(text)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_distinguishes_similar_licenses_in_text_and_comments(template):
    comment_block = textwrap.indent(
        textwrap.fill(f"Licensed {template.text}".upper(), 50), " * "
    )
    for seed in range(5):
        assert licenses_in(f"{prose(seed)} {template.text} {prose(-seed)}") == [
            template.license
        ]
        assert licenses_in(f"{prose(seed)}\n{comment_block}") == [template.license]
    assert licenses_in(template.text) == [template.license]


def test_keyword_and_compression_prefilters_match_exhaustive_scan():
    text = " ".join(
        f"{template.text} {prose(n, n % 7)}" for n, template in enumerate(TEMPLATES)
    )
    exhaustive_scanner = LicenseScanner(ScanSettings(n_winners=len(TEMPLATES)))
    exhaustive_scanner.candidate_blocks = lambda words: [
        (start, start + 220) for start in range(0, len(words), 110)
    ]
    expected_notices = exhaustive_scanner.scan(text)
    assert (
        licenses_in(text)
        == [notice.license for notice in expected_notices]
        == [license for license, _ in TEMPLATES]
    )


def test_reports_minor_wording_differences():
    modified_text = LONGEST_TEMPLATES["MIT"].replace(
        "free of charge", "entirely free of cost"
    )
    (notice,) = LicenseScanner().scan(f"Héllo. {modified_text} Bye.")
    assert (notice.license, notice.missing_words, notice.added_words) == (
        "MIT",
        ["charge"],
        ["entirely", "cost"],
    )
    assert (notice.start, notice.end) == (
        7,
        6 + len(modified_text),
    ) and notice.saved_bytes > 200


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Apache License, Version 1.1.",
        "Licensed under CC BY-NC 2.5.",
        LONGEST_TEMPLATES["MIT"].replace("is hereby", "is not hereby"),
        LONGEST_TEMPLATES["MIT"][:200],
        "This work is not licensed under the MIT License.",
        "It isn't available under CC BY 4.0, and is no longer distributed under the Apache License 2.0.",
        '"Secondary License" means either the GNU Lesser General Public License, Version 2.1, or a later version.',
        "A driving license gives permission to drive, and some seats are reserved.",
    ],
)
def test_ignores_other_versions_negations_and_incidental_mentions(text):
    assert licenses_in(text) == []


@pytest.mark.parametrize(
    "text, license",
    [
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("# SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0-or-later"),
        ("Name: tool\nLicense: MIT\nAuthor: nobody", "MIT"),
        ("Licensed under the GNU General Public License v3.0", "GPL-3.0"),
        (
            "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT",
            "CC0-1.0",
        ),
        (
            "     GNU LESSER GENERAL PUBLIC LICENSE\n       Version 3, 29 June 2007\n\n Copyright (C)",
            "LGPL-3.0",
        ),
        ("Like it or not. Released under the MIT License.", "MIT"),
    ],
)
def test_detects_tags_short_notices_and_license_titles(text, license):
    assert licenses_in(text) == [license]
    assert [
        finding["license"]
        for finding in LicenseScanner().scan_all(pa.array([text.encode()]))[0].as_py()
    ] == [license]


def test_custom_template_tolerates_missing_words_and_first_template_wins_ties():
    template_words = "take this thing and do with it just what you want to as long as you buy me a tea".split()
    scanner = LicenseScanner(
        ScanSettings(
            [
                LicenseTemplate(name, " ".join(template_words))
                for name in ("Tea", "Other")
            ]
        )
    )
    for dropped_indices in combinations(range(len(template_words)), 2):
        text = " ".join(
            word
            for index, word in enumerate(template_words)
            if index not in dropped_indices
        )
        [findings] = scanner.scan_all(
            pa.array([f"{prose(1)} {text} {prose(2)}".encode()])
        ).to_pylist()
        assert [finding["license"] for finding in findings] == ["Tea"]


def test_corpus_scan_matches_substring_search(spark, small_dir):
    docs = queries.read(spark, small_dir, "documents").collect()
    expected = [
        (
            doc.doc_id,
            [name for name, notice in CORPUS_NOTICES.items() if notice in doc.text],
        )
        for doc in docs
    ]
    assert collect_sorted_tuples(
        queries.document_licenses(spark, small_dir), "doc_id", "licenses"
    ) == sorted(expected, key=repr)
    assert {name for _, names in expected for name in names} == set(CORPUS_NOTICES)


def test_handles_edge_case_rows(spark):
    multi_license_text = (
        "All rights reserved. Released under the MIT licence. All rights reserved."
    )
    long_text = f"{prose(1, 300_000)} {'license ' * 5000} under CC0 1.0"
    docs = documents(
        spark,
        [
            (1, multi_license_text),
            (1, multi_license_text),
            (None, long_text),
            (2, None),
            (3, ""),
        ],
    )
    actual = collect_sorted_tuples(
        scan_licenses(with_conflicting_columns(docs)), "doc_id", "licenses"
    )
    assert actual == [
        (1, [ALL_RIGHTS_RESERVED, "MIT"]),
        (1, [ALL_RIGHTS_RESERVED, "MIT"]),
        (2, []),
        (3, []),
        (None, ["CC0-1.0"]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
