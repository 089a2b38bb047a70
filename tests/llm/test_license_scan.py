"""Test that license rules match their target phrases, and that prefiltering and suppression drop no valid matches."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    write_data_dir,
    run_reference_sql,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows
from tremorgrid.llm.license_rules import (
    HINT,
    LICENSE_NAME,
    RULES,
    SPDX_TAG,
    build_signature_rule,
)
from tremorgrid.llm.license_scan import (
    Match,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from tremorgrid.llm.queries import license_scan

SCANNER = LicenseScanner(RULES)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", "mit"),
        ("Licensed under the Apache License, Version 2.0.", "apache-2"),
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc cc-by-nc-4"),
        ("CC BY-SA 3.0", "cc-by-sa-3"),
        (
            "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
            "cc-by-nc-nd-4",
        ),
        ("https://creativecommons.org/licenses/by/2.5/", "cc-by-2.5"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "gpl-3",
        ),
        ("GNU Lesser General Public Licence v2.1", "lgpl-2.1"),
        ("the GNU Affero General Public License", "agpl"),
        ("GPLv2 or later", "gpl-2-or-later"),
        ("// SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"),
        ("SPDX-License-Identifier: MIT-0", "mit-0"),
        (
            " * Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this software",
            "mit",
        ),
        ("Dual licensed: MPL 2.0 and EPL-2.0", "dual-license epl-2 mpl-2"),
        ("© 2021 Someone. Tous droits réservés.", "all-rights-reserved copyright"),
        ("Licensed under the Frobnicator terms", "unknown-license"),
        ("This file is not licensed under the GPL version 3.", ""),
        ("It is not released under the MIT license.", "mit"),
        ("Er kam mit dem Zug. The Apache lived in the west.", ""),
    ],
)
def test_license_statements_produce_expected_labels(text, labels):
    assert (
        sorted({detection[0] for detection in SCANNER.scan(text.encode())[1]})
        == labels.split()
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 25))
def test_every_match_contains_a_prefilter_keyword(first, data):
    for rule in RULES[first : first + 25]:
        example = data.draw(
            st.from_regex(re.sub(r"\(\?[=!][^)]*\)", "", rule.pattern), fullmatch=True)
        )
        assert rule.keywords.intersection(example.split(" ")), rule


def test_overlaps_are_resolved_by_containment_priority_and_order():
    tag_rule, name_rule, other_name_rule, hint_rule = (
        build_signature_rule(f"r{n}", "A", kind)
        for n, kind in enumerate([SPDX_TAG, LICENSE_NAME, LICENSE_NAME, HINT])
    )
    expected = [
        Match(20, 22, tag_rule),
        Match(0, 5, name_rule),
        Match(4, 8, name_rule),
        Match(8, 9, hint_rule),
        Match(23, 25, hint_rule),
    ]
    suppressed = [
        Match(1, 3, name_rule),
        Match(0, 5, other_name_rule),
        Match(7, 9, hint_rule),
        Match(18, 24, name_rule),
    ]
    assert sorted(resolve_overlaps(expected + suppressed)) == sorted(expected)


def test_base_phrases_match_reference_sql(spark, tmp_path):
    rows = [
        *enumerate(
            [
                None,
                "",
                "...",
                "CC-BY-NC_cc by nc-sa",
                "under the MIT licensee",
                "ſ under\nthe mit\0license",
            ]
        ),
        (
            6,
            generate_text(1, 80_000)
            + " Apache License (Version 2) é under the mit license",
        ),
        *[
            (7, "cc by nc"),
            (7, "cc by nc"),
            (None, "écc by nc; cc\xa0by nc; apache license version 20"),
        ],
    ]
    result = license_scan(spark, write_data_dir(tmp_path, rows)).toArrow()
    assert_same_rows(
        result.drop_columns(["labels", "score"]),
        run_reference_sql("base_license_phrases", rows),
    )
    for *_, base_labels, labels, score in collect_rows(result):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(",")) and (
            0 < score <= 1
        ) == bool(labels)


def test_detections_include_word_offsets(spark):
    (row,) = scan_licenses(documents(spark, ["So: all rights reserved."])).collect()
    assert (row.n_words, [tuple(detection) for detection in row.detections]) == (
        4,
        [("all-rights-reserved", 1, 4, 0.6, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
