"""Detect and redact PII by scoring candidates with gradient boosting, using only column expressions.

Valid matches of the strict patterns are always reported. Loose patterns generate additional,
overlapping candidates, which boosted trees score by format and context. A threshold per PII kind,
calibrated on held-out annotations, selects the candidates to redact. Scanning requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.boosting import BoostedTrees
from edgeloom.llm.columns import typed_literal, let, prefix_scan, sanitise_text
from edgeloom.llm.pii_candidates import (
    STRICT_PATTERNS,
    PII_KINDS,
    LOOSE_PATTERNS,
    extract_match_features,
    find_matches,
    passes_check,
)
from edgeloom.plans.scratch import materialize, scratch_scope

# One in this many texts is held out from training to calibrate the thresholds.
_CALIBRATION_SHARE = 4


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII using boosted trees to score candidates and a minimum score for each kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        precision: float = 0.97,
        max_candidates: int = 100_000,
    ) -> PiiDetector:
        """Train on ``text`` and its ground-truth ``spans``, each with ``kind``, ``start`` and ``end``.

        Uses a uniform sample of at most ``max_candidates`` candidates. Each kind gets the lowest
        threshold of at least 0.5 at which held-out candidates reach ``precision``. A kind that never
        reaches it, or has no examples, gets no threshold and is detected by strict patterns only.
        """
        with scratch_scope(annotated.sparkSession):
            candidates = _label_candidates(annotated)
            sample = materialize(
                candidates.orderBy(*candidates.columns).limit(max_candidates)
            )
            is_held_out = F.pmod("draw", F.lit(_CALIBRATION_SHARE)) == 0
            training_rows = (
                sample.filter(~is_held_out).select("features", "label").collect()
            )
            if not training_rows:
                return cls(BoostedTrees([], depth=1), {})
            trees = BoostedTrees.fit(*map(np.array, zip(*training_rows)))
            score = trees.probability(F.col("features")).alias("score")
            scored = sample.filter(is_held_out).select("kind", "label", score)
            return cls(trees, _calibrate_thresholds(scored, precision))

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans in a full text, sorted by kind (in ``PII_KINDS`` order), then start.

        Each span has a ``kind``, a ``start`` and an exclusive ``end`` as zero-based code point
        offsets, a ``score`` and ``is_base``, which flags strict matches. Candidates contained in
        another span are dropped. Null or empty text has no spans.
        """
        return let(sanitise_text(text), self._spans)

    def _spans(self, text: Column) -> Column:
        def to_span(match: Column, score: Column, is_base: bool) -> Column:
            """Build a struct that sorts wider, higher-confidence spans before those they contain."""
            return F.struct(
                match["start"].alias("start"),
                (-match["end"]).alias("minus_end"),
                F.lit(not is_base).alias("is_added"),
                (-score).alias("minus_score"),
                F.array_position(F.lit(list(PII_KINDS)), match["kind"])
                .cast("int")
                .alias("kind"),
            )

        def score_match(match: Column) -> Column:
            return to_span(
                match, let(extract_match_features(match), self.trees.probability), False
            )

        valid_matches = F.filter(find_matches(text, STRICT_PATTERNS), passes_check)
        strict_spans = F.transform(
            valid_matches, lambda match: to_span(match, F.lit(1.0), True)
        )
        min_scores = typed_literal(
            [self.thresholds.get(kind) for kind in PII_KINDS], "array<double>"
        )
        loose_spans = F.filter(
            F.transform(find_matches(text, LOOSE_PATTERNS), score_match),
            lambda span: -span["minus_score"] >= F.element_at(min_scores, span["kind"]),
        )
        return _sort_by_kind(
            let(
                F.sort_array(F.concat(strict_spans, loose_spans)), _drop_contained_spans
            )
        )


def redact(text: Column | str, spans: Column) -> Column:
    """Replace each span in the text with a tag such as ``<EMAIL>``; overlapping spans share one tag."""

    def replace_spans(characters: Column, ordered: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), tag),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(ordered, build_segment), ""), suffix)

    def redact_sorted_spans(ordered: Column) -> Column:
        inputs = F.struct(
            F.split(text, "").alias("characters"),
            _running_max_end(ordered["end"]).alias("reach"),
        )
        return let(
            inputs,
            lambda bound: replace_spans(bound["characters"], ordered, bound["reach"]),
        )

    text = sanitise_text(text)
    sortable_spans = F.transform(
        spans, lambda s: F.struct(*(s[f].alias(f) for f in ("start", "end", "kind")))
    )
    return F.when(
        F.size(spans) > 0, let(F.sort_array(sortable_spans), redact_sorted_spans)
    ).otherwise(text)


def _label_candidates(annotated: DataFrame) -> DataFrame:
    """Label a candidate positive if it and a same-kind annotation overlap by more than 2/3 of each."""
    texts = annotated.select(sanitise_text("text").alias("text"), "spans")
    candidates = materialize(texts).withColumn(
        "match", F.explode(find_matches(F.col("text"), LOOSE_PATTERNS))
    )
    overlap = "least(s.end, match.end) - greatest(s.start, match.start)"
    max_length = "greatest(s.end - s.start, match.end - match.start)"
    is_positive = f"exists(spans, s -> s.kind = match.kind AND 3 * ({overlap}) > 2 * {max_length})"
    return candidates.select(
        F.xxhash64("text").alias("draw"),
        "match.kind",
        extract_match_features(F.col("match")).alias("features"),
        F.expr(f"int({is_positive} IS TRUE) AS label"),
    )


def _calibrate_thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """Return each kind's lowest threshold among 0.50, 0.51, ... 0.99 that reaches ``precision``."""
    grid = scored.selectExpr("*", "explode(sequence(50, 99)) AS percent")
    precisions = (
        grid.filter("score * 100 >= percent")
        .groupBy("kind", "percent")
        .agg(F.avg("label"))
    )
    min_thresholds = (
        precisions.filter(F.col("avg(label)") >= precision)
        .groupBy("kind")
        .min("percent")
    )
    return {kind: percent / 100 for kind, percent in min_thresholds.collect()}


def _running_max_end(ends: Column) -> Column:
    """Return an array whose element ``i`` is the maximum end offset of the first ``i`` spans."""
    return prefix_scan(F.array_prepend(ends, 0), F.greatest)


def _drop_contained_spans(ordered: Column) -> Column:
    return let(
        _running_max_end(F.transform(ordered, lambda span: -span["minus_end"])),
        lambda max_ends: F.filter(
            ordered, lambda s, i: ~s["is_added"] | (-s["minus_end"] > max_ends[i])
        ),
    )


def _sort_by_kind(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        output_span = F.struct(
            F.element_at(F.lit(list(PII_KINDS)), span["kind"]).alias("kind"),
            span["start"].alias("start"),
            (-span["minus_end"]).alias("end"),
            (-span["minus_score"]).alias("score"),
            (~span["is_added"]).alias("is_base"),
        )
        return F.struct(span["kind"].alias("order"), output_span.alias("span"))

    return F.sort_array(F.transform(spans, add_sort_key))["span"]
