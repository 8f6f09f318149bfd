"""Test the license scan against a brute-force comparison of every passage with every template."""

import re
import textwrap
from itertools import combinations

import pytest
import regex

from tablewarden.llm.license_templates import MIT_TEXT, TEMPLATES
from tablewarden.llm.licenses import license_scan, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    corpus,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows


def pairs_of(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return set(zip(words, words[1:]))


TEMPLATE_BIGRAMS = [
    (name, pairs_of(template))
    for name, variants in TEMPLATES.items()
    for template in variants
]


def reference_license_match(text: str | None, with_runs: bool = False) -> tuple:
    text = text or ""
    sentences = regex.split(r"\n|[.!?][ \t]+(?=\p{Lu})", text)
    paragraphs = re.split(r"\n *\n", text)
    paragraph_runs = (
        (
            " ".join(paragraphs[i:j])
            for i, j in combinations(range(len(paragraphs) + 1), 2)
        )
        if with_runs
        else ()
    )
    passage_bigrams = map(
        pairs_of, {*sentences, *text.split("\n"), *paragraphs, *paragraph_runs, text}
    )
    best_matches = [
        min(
            (-2 * len(passage & template) / (len(passage) + len(template)), name)
            for name, template in TEMPLATE_BIGRAMS
        )
        for passage in passage_bigrams
    ]
    matches = sorted(match for match in best_matches if -match[0] >= 0.8)
    top_match = (matches[0][1], -matches[0][0]) if matches else (None, None)
    return (*top_match, ",".join(sorted({name for _, name in matches})))


def summary(scanned):
    return scanned.selectExpr("doc_id", "license", "dice", "array_join(licenses, ',')")


def test_sample_matches_brute_force(spark, sample):
    expected = [
        (doc_id, *reference_license_match(text))
        for doc_id, text, *_ in read_sample_rows(sample)
    ]
    assert len({row[1] for row in expected}) > 4
    scanned = license_scan(spark, sample)
    assert_rows(summary(scanned), expected)
    assert_native_plan(scanned)


def test_detects_notices_and_full_texts_regardless_of_formatting(spark):
    rewrapped = "\n\n".join(
        textwrap.fill(paragraph, 50, subsequent_indent="# ")
        for paragraph in MIT_TEXT.split("\n\n")
    )
    cases = {
        f"Copyright (c) 2020 Nobody\n\n{rewrapped}": "MIT",
        f"{generate_text(1, 200)}\n\n{rewrapped}\n\n{generate_text(2, 200)}": "MIT",
        f"{generate_text(3)}\nTHIS WORK is licenced under the GNU General Public Licence (version 2)\n{generate_text(4)}": "GPL-2.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        TEMPLATES["BSD-3-Clause"][0].replace(
            "copyright holder", "university"
        ): "BSD-3-Clause",
        "She studied at the MIT and got a driving license, under the old rules.": None,
    }
    scanned = scan_licenses(corpus(spark, enumerate(cases)))
    assert_rows(scanned.select("doc_id", "license"), enumerate(cases.values()))


def test_notice_inside_long_line_matches_once(spark):
    texts = [
        f"Title\n{generate_text(1, 50)} Released under\tthe MIT License. {generate_text(2, 50)}",
        f"{generate_text(3)} Licensed under the Apache License, Version 2.0! Übrigens {generate_text(4)}",
        "Released under the MIT License.",
        f"{generate_text(5)} The bird was released under the old bridge. The MIT has a license. {generate_text(6)}",
    ]
    assert dict(
        scan_licenses(corpus(spark, enumerate(texts)))
        .select("doc_id", "matches")
        .collect()
    ) == {
        0: [("MIT", 1.0, "sentence", 2)],
        1: [("Apache-2.0", 1.0, "sentence", 1)],
        2: [("MIT", 1.0, "line", 1)],
        3: [],
    }


def test_detects_embedded_multi_paragraph_license(spark):
    bsd2, bsd3 = (
        TEMPLATES[f"BSD-{n}-Clause"][0].replace(
            " THIS SOFTWARE IS", "\n\nTHIS SOFTWARE IS"
        )
        for n in (2, 3)
    )
    bodies = [
        bsd2,
        bsd3,
        "\n\n".join(textwrap.wrap(bsd3, 80)),
        f"{bsd2}\n\n{generate_text(3)}\n\n{bsd3}",
        bsd2[150:-150],
    ]
    bodies += [
        "Released under\n\nthe MIT License",
        "Released under the MIT License\n\nEnd",
        "\n\n".join(["Menu"] * 30),
    ]
    rows = [
        (i, f"{generate_text(1, 30)}\n\nTerms\n\n{body}\n\n{generate_text(2, 30)}")
        for i, body in enumerate(bodies)
    ]
    scanned = scan_licenses(corpus(spark, rows))
    assert_rows(
        summary(scanned),
        [(i, *reference_license_match(text, with_runs=True)) for i, text in rows],
    )

    matches = dict(scanned.select("doc_id", "matches").collect())
    assert matches[0] == [("BSD-2-Clause", 1.0, "paragraphs", 3)]
    assert matches[1] == matches[2] == [("BSD-3-Clause", 1.0, "paragraphs", 3)]
    assert matches[3] == [
        ("BSD-2-Clause", 1.0, "paragraphs", 3),
        ("BSD-3-Clause", 1.0, "paragraphs", 6),
    ]
    assert matches[6] == [("MIT", 1.0, "line", 5)]


def test_threshold_is_inclusive_and_ties_break_by_name(spark):
    templates = {
        "Second's": ["a b c d e f"],
        "First": ["a b c d e g"],
        "Long": ["a b c d e h i j k l m"],
    }
    scanned = scan_licenses(
        corpus(spark, [(1, "x\nA b c d e z"), (2, "a b c d y z")]), templates
    )
    assert dict(scanned.select("doc_id", "matches").collect()) == {
        1: [("First", 0.8, "line", 2)],
        2: [],
    }


def test_handles_edge_cases_and_empty_input(spark):
    assert_rows(
        summary(scan_licenses(corpus(spark, EDGE_CASE_ROWS))),
        [(row[0], None, None, "") for row in EDGE_CASE_ROWS],
    )
    assert scan_licenses(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(corpus(spark, []), {"Short": ["word"]})
