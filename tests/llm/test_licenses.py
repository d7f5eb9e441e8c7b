"""Tests for license scanning. The notices in these texts are synthetic test data and do not license anything."""

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashcast.llm.license_templates import TEMPLATES, LicenseTemplate
from crashcast.llm.licenses import (
    longest_increasing_subsequence,
    patience_alignment,
    scan_licenses,
)
from tests.llm.samples import assert_rows, documents, make_edge_case_rows, generate_text


@settings(deadline=None)
@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    longest = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert longest == sorted(longest) and not any(
        list(c) == sorted(c) for c in combinations(values, len(longest) + 1)
    )


@settings(deadline=None)
@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert len(patience_alignment(f"xy{template}z", template)) == len(template)


def test_aligns_words_that_are_unique_only_within_a_gap():
    assert patience_alignment("x.a.y.a.z", "xayaz") == [
        (0, 0),
        (2, 1),
        (4, 2),
        (6, 3),
        (8, 4),
    ]


def test_identifies_each_template_at_end_of_long_text(spark):
    prefix = f"{generate_text(random.Random(0), 20_000)} the of this the\n"
    rows = [
        (i, f"{prefix}{template.text.upper()} the")
        for i, template in enumerate(TEMPLATES)
    ]
    expected = [
        (i, template.license, 1.0, [len(prefix.encode())])
        for i, template in enumerate(TEMPLATES)
    ]
    assert_rows(
        scan_licenses(documents(spark, rows)),
        ["doc_id", "license", "coverage", "notices.start"],
        expected,
    )


def test_detects_reworded_and_multiple_notices_but_ignores_scattered_words(spark):
    filler = " x" * 20 + " "
    cases = {
        "Distributed under the “MIT” license": (["MIT"], [0.8]),
        "Released under the very permissive MIT License": (["MIT"], [1.0]),
        "Released under the Example License.": ([], []),
        filler.join(["all", "rights", "reserved"]): ([], []),
        "reserved rights all": ([], []),
        filler.join(["All rights reserved."] * 2): (
            ["LicenseRef-All-Rights-Reserved"] * 2,
            [1.0] * 2,
        ),
        "All rights reserved. " * 3: (["LicenseRef-All-Rights-Reserved"], [1.0]),
        "All rights reserved. Licensed under CC BY 4.0": (
            ["CC-BY-4.0", "LicenseRef-All-Rights-Reserved"],
            [1.0] * 2,
        ),
        f"{TEMPLATES[2].text} {TEMPLATES[0].text}": (["Apache-2.0", "MIT"], [1.0] * 2),
    }
    result_df = scan_licenses(documents(spark, list(enumerate(cases))))
    expected = [(doc_id, *notices) for doc_id, notices in enumerate(cases.values())]
    assert_rows(result_df, ["doc_id", "notices.license", "notices.coverage"], expected)


def test_edge_case_rows_have_no_license(spark):
    assert_rows(
        scan_licenses(documents(spark, make_edge_case_rows())),
        ["*"],
        [(i, None, 0.0, []) for i, _ in make_edge_case_rows()],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="have words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("None", "...")])
