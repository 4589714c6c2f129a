"""Tests for license rules, the keyword prefilter and match suppression."""

import random
import re
from re import _parser

import pytest

from orderloom.llm.license_rules import RULES, parse_rules
from orderloom.llm.license_scan import scan_licenses
from tests.llm.corpus import collect_by_id, create_text_df, add_conflicting_columns

LICENSE_STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "under the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0 or later": ["agpl-3.0-or-later"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
    "CC BY-NC-SA 4.0. All rights reserved.": ["cc-by-nc-sa-4.0", "all-rights-reserved"],
    "https://creativecommons.org/licenses/by-nd/3.0/": ["cc-by-nd"],
    """# the GNU General Public License as published by
       # the Free Software Foundation; either version 2 of the License, or
       # (at your option) any later version.""": [
        "gpl-2.0-or-later"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "It is not licensed under the MIT License, and incompatible with the GPL v2.": [],
    "Permit licenses; submit license plates. Kaffee mit Milch.": [],
}


def test_keeps_most_specific_license_match(spark):
    detections = collect_by_id(
        scan_licenses(create_text_df(spark, [*LICENSE_STATEMENTS])), "detections"
    )
    unsuppressed_labels = [
        [match.label for match in row if not match.suppressed] for row in detections
    ]
    assert dict(zip(LICENSE_STATEMENTS, unsuppressed_labels)) == LICENSE_STATEMENTS


def generate_matching_text(pattern, rng):
    """Generate a random string that matches a parsed regular expression."""
    generators = {
        "LITERAL": chr,
        "NOT_LITERAL": lambda _: "x",
        "IN": lambda options: generate_matching_text([rng.choice(options)], rng),
        "BRANCH": lambda value: generate_matching_text(rng.choice(value[1]), rng),
        "SUBPATTERN": lambda value: generate_matching_text(value[3], rng),
        "MAX_REPEAT": lambda value: generate_matching_text(value[2], rng)
        * rng.randint(value[0], 1),
        "MIN_REPEAT": lambda value: generate_matching_text(value[2], rng),
    }
    return "".join(generators[str(opcode)](value) for opcode, value in pattern)


@pytest.mark.parametrize("seed", range(3))
def test_prefilter_has_no_false_negatives(seed):
    rng = random.Random(seed)
    assert len(RULES) > 250
    for rule in RULES:
        parsed = _parser.parse(rule.pattern)
        for example in {generate_matching_text(parsed, rng) for _ in range(40)}:
            assert (
                re.fullmatch(rule.pattern, example)
                and " ".join(example.split()) == example
            )
            assert set(rule.keywords) & set(example.split()), (rule.label, example)


def test_resolves_overlaps_by_priority_containment_and_order(spark):
    high_priority_rules = parse_rules("high; c; c d", priority=2, confidence=0.9)
    rule_table = (
        "wide; a; a <~1> c\ninner; x; x\nleft; x; x y\ntwin; y; x y\nright; y; y z"
    )
    rules = [*parse_rules(rule_table, priority=1, confidence=0.4), *high_priority_rules]
    scanned_df = scan_licenses(
        create_text_df(spark, ["a b c d", "a c", "x y z"]), rules
    )
    assert collect_by_id(scanned_df, "labels", "score") == [
        (["high"], 0.9),
        (["wide"], 0.4),
        (["left", "right"], 0.4),
    ]


def test_handles_edge_case_rows(spark):
    lgpl_text = "😀 é: Lesser General\nPublic-LICENSE!"
    texts = [
        None,
        "",
        lgpl_text,
        lgpl_text,
        "MIT license, " * 20_000 + "x " * 1_000_000 + "WTFPL",
    ]
    scanned_df = scan_licenses(
        add_conflicting_columns(
            create_text_df(spark, texts), "labels", "Score", "detections"
        )
    )
    assert collect_by_id(scanned_df, "n_words", "labels", "score", "`a.b`") == [
        *[(0, [], 0, "extra")] * 2,
        *[(6, ["gpl", "lgpl"], 0.75, "extra")] * 2,
        (1_040_001, ["mit", "wtfpl"], 0.75, "extra"),
    ]
    _, _, (_, base_match), _, long_text_matches = collect_by_id(
        scanned_df, "detections"
    )
    assert (base_match.suppressed, base_match.first_word) == (True, 3)
    assert lgpl_text[base_match.start : base_match.end] == "General\nPublic-LICENSE"
    assert sum(match.base for match in long_text_matches) == 20_000
