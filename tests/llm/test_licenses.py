"""Tests for license detection on known notices, and for candidate pruning against brute force."""

from __future__ import annotations

import random
import textwrap

import pytest
from pyspark.sql import functions as F

from edgeloom.llm.license_templates import TEMPLATES, Template
from edgeloom.llm.licenses import LicenseScanner, bigrams
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, create_texts_df
from tests.support import rows_of


def evaluate_expression(spark, expression, texts) -> list:
    df = create_texts_df(spark, enumerate(texts)).repartition(4)
    return [value for _, value in rows_of(df.select("doc_id", expression))]


def test_detects_licenses_embedded_in_other_text(spark):
    filler = " ".join(generate_words(1, 300))
    mit_text = max(
        (template.text for template in TEMPLATES if template.license == "MIT"), key=len
    )
    header = textwrap.indent(
        textwrap.fill(f"Copyright 2020 Somebody. {mit_text}", 60), " * "
    )
    cases = {
        f"{filler}\nDistributed under the MIT licence\n{filler}": ["MIT"],
        f"{filler}\n\n{header.upper()}\n\n{filler}": ["MIT"],
        f"{filler}. This project is released under GNU GPLv2. {filler}": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "// SPDX-License-Identifier: Apache-2.0\nint x;": ["Apache-2.0"],
        "Licensed under CC BY-NC 4.0.\n" * 3
        + "Licensed under CC BY 4.0": ["CC-BY-4.0", "CC-BY-NC-4.0"],
        "© 2021 Somebody. All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
        "This work is licensed under the Fancy License.": [],
        "A pilot's license was released to a student at MIT, and all seats are reserved.": [],
    }
    detected = evaluate_expression(
        spark, LicenseScanner(spark).matches("text")["license"], cases
    )
    assert list(map(sorted, detected)) == list(cases.values())


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    rng, passages = random.Random(0), []
    for template in TEMPLATES * 3:
        # Deliberately corrupt each template and collapse it into a single sentence.
        words = [
            word.rstrip(".") for word in template.text.split() if rng.random() < 0.93
        ]
        passages.append(
            " ".join(words + generate_words(len(passages), rng.choice([0, 0, 1, 4])))
        )
    texts = [*passages, *(template.text for template in TEMPLATES)]
    bigram_sets = list(
        map(set, evaluate_expression(spark, bigrams(F.col("text")), texts))
    )
    detected = evaluate_expression(
        spark, LicenseScanner(spark, threshold=threshold).matches("text"), passages
    )
    for passage_set, matches in zip(bigram_sets, detected):
        best_match = max(
            (
                2
                * len(passage_set & template_set)
                / (len(passage_set) + len(template_set)),
                template.license,
            )
            for template, template_set in zip(TEMPLATES, bigram_sets[len(passages) :])
        )
        assert [match[:2] for match in matches] == (
            [best_match] if best_match[0] >= threshold else []
        )
    assert 100 < sum(map(bool, detected)) < len(passages)


def test_handles_edge_case_texts_and_templates(spark):
    assert evaluate_expression(
        spark, LicenseScanner(spark).matches("text"), EDGE_CASE_TEXTS
    ) == [[]] * len(EDGE_CASE_TEXTS)
    custom_templates = [
        Template("blank", "none", "..."),
        *(Template(name, "own", "Ask us first") for name in "ba"),
    ]
    scans = (
        LicenseScanner(spark, templates).matches("text")["license"]
        for templates in (custom_templates, [])
    )
    assert evaluate_expression(spark, F.array(*scans), ["ask us first!", ""]) == [
        [["b"], []],
        [[], []],
    ]
