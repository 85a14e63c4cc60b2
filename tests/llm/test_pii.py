"""Tests for PII detection against reference regexes, and for the boosted trees on held-out data.

All addresses and numbers in this file are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgeloom.llm import jobs
from edgeloom.llm.boosting import BoostedTrees
from edgeloom.llm.pii import PiiDetector, redact
from edgeloom.llm.pii_examples import generate_synthetic_examples
from edgeloom.sources.frames import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_texts_df, write_texts
from tests.support import query, rows_of

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def canonical_spans(text: str) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark) -> PiiDetector:
    return PiiDetector.fit(generate_synthetic_examples(spark))


def redact_texts(spark, detector, texts) -> list[str]:
    df = create_texts_df(spark, enumerate(texts)).repartition(4)
    spans_df = df.withColumn("spans", detector.spans("text"))
    return [
        text
        for _, text in rows_of(
            spans_df.select("doc_id", redact("text", F.col("spans")))
        )
    ]


def test_job_spans_match_reference_patterns(spark, sample, tmp_path):
    fragments = [
        *"ab@@..--  +()_%\n😀é٣0129",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "x@y.z",
        "+49 30 123456",
    ]
    fragments += ["4111111111111111", "4111 1111 1111 1111"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2000)),
    ]
    texts += [text for (text,) in query(sample, "SELECT text FROM documents")]
    write_texts(
        tmp_path / "documents.parquet", [*enumerate(texts), (None, None), (1, "")]
    )
    rows = jobs.personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        expected_spans = canonical_spans(texts[row.doc_id or 0] or "")
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(s.startswith(kind) for s in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans


def test_detects_non_canonical_pii_from_context_and_format(spark, detector):
    cases = {
        "😀 Write to jane [at] example [dot] org today.": "😀 Write to <EMAIL> today.",
        "Ask müller@example.de, please": "Ask <EMAIL>, please",
        "Our desk: (202) 555-0143.": "Our desk: <PHONE>.",
        "You can call me on 2025550143 tonight": "You can call me on <PHONE> tonight",
        "It came via 2001:db8::8a2e:370:7334 and 203[.]0[.]113[.]9": "It came via <IP> and <IP>",
        "both 4111111111111111 5555555555554444 work": "both <CARD> <CARD> work",
        "see +1 (202) 555-0143 4111111111111111 here": "see <PHONE> <CARD> here",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        "It opened on 2021-03-04 at 10:15:30 and ran 1999-2004.",
        "Pi is 3.1415926 and the town has 1 250 000 people.",
        'token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"',
        "Use std::vector with left-pad@latest under Apache License, Version 2.0.",
    ]
    assert redact_texts(spark, detector, [*cases, *non_pii_texts]) == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_detector_has_high_holdout_precision_and_recall(spark, detector):
    holdout_df = generate_synthetic_examples(spark, 2000, seed=1)
    results = holdout_df.select("spans.kind", detector.spans("text")["kind"]).collect()
    true_positives = sum(
        bool(labels) and labels[0] in predicted for labels, predicted in results
    )
    assert true_positives / sum(bool(predicted) for _, predicted in results) > 0.94
    assert true_positives / sum(bool(labels) for labels, _ in results) > 0.95


def test_avoids_catastrophic_backtracking(spark, detector):
    runs = [unit * 100_000 for unit in ("7", "1 ", "a", "a.", "1.", "(", ":")]
    texts = [
        *runs,
        runs[2] + "@",
        "x@" + runs[3] + "b",
        "+1" + runs[5],
        "é a@b.c " * 20_000,
        None,
    ]
    results = redact_texts(spark, detector, texts)
    assert results[-5:] == [texts[-5], "<EMAIL>", texts[-3], "é <EMAIL> " * 20_000, ""]


def test_untrained_detector_finds_only_canonical_forms(spark):
    untrained = PiiDetector.fit(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, untrained, ["a@b.c (202) 555-0143"]) == [
        "<EMAIL> (202) 555-0143"
    ]


def test_boosted_trees_learn_feature_interaction_and_predict_in_sql(spark):
    features = np.random.default_rng(0).integers(0, 6, (500, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 2] > 3)
    df = create_small_df(
        spark, enumerate(features.tolist()), "n int, features array<int>"
    )
    probability = BoostedTrees.fit(features, labels.astype(int), rounds=20).probability(
        F.col("features")
    )
    assert [
        predicted for _, predicted in rows_of(df.select("n", probability > 0.5))
    ] == labels.tolist()
