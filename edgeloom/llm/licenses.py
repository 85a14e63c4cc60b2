"""Detect license texts and notices by word-bigram Dice similarity, using only column expressions.

A license is usually a small part of a document, so each paragraph, line and sentence is compared
in addition to the full text. Two lossless filters prune nearly all comparisons: a text must contain
one of a template's keywords to share enough bigrams with it, and two sets can reach the Dice
threshold only if their sizes are close. Scanning requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.columns import typed_literal, let, sanitise_text
from edgeloom.llm.license_templates import TEMPLATES, Template

_WORD_PATTERN = r"\p{L}++|\d++(?:\.\d++)*+"
_BOUNDARY_PATTERNS = {
    "paragraph": r"\n[ \t\r]*+\n",
    "line": r"\n",
    "sentence": r"[.!?]\s",
}

# Maps words that notices use interchangeably to a canonical form; "" drops the word.
_WORD_REPLACEMENTS = {
    **dict.fromkeys(["a", "an", "the", "v", "version", "only"], ""),
    **dict.fromkeys(
        ["licenced", "released", "distributed", "available", "provided"], "licensed"
    ),
    **dict.fromkeys(
        ["software", "program", "library", "project", "code", "content"], "work"
    ),
    **{f"{number}.0": str(number) for number in range(1, 5)},
    **{f"{family}v": family for family in ("gpl", "lgpl", "agpl")},
    "licence": "license",
}


class LicenseScanner:
    """Matches texts against license templates and reports scores of at least ``threshold``.

    Templates are embedded in the query plan. Texts and templates are normalised the same way,
    ignoring case, punctuation, articles and the variants in ``_WORD_REPLACEMENTS``. Passages are
    padded at both ends so that the first and last words carry the same weight as the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[Template] = TEMPLATES,
        threshold: float = 0.8,
    ):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a threshold lies above 0 and at most at 1, unlike {threshold}"
            )
        self._threshold = threshold
        texts = typed_literal(
            [template.text for template in templates], "array<string>"
        )
        bigram_sets = (
            spark.range(1).select(F.transform(texts, lambda t: bigrams(t))).first()[0]
        )
        self._templates = typed_literal(
            [
                {
                    "license": template.license,
                    "terms": template.terms,
                    "bigrams": bigram_set,
                }
                for template, bigram_set in zip(templates, bigram_sets)
            ],
            "array<struct<license: string, terms: string, bigrams: array<string>>>",
        )
        keywords = {
            word for bigram_set in bigram_sets for word in self._cue_words(bigram_set)
        }
        self._cues = sorted(
            {
                *keywords,
                *(
                    w
                    for w, canonical in _WORD_REPLACEMENTS.items()
                    if canonical in keywords
                ),
            }
        )

    def matches(self, text: Column | str) -> Column:
        """Return the license matches in a full text, sorted by descending score.

        Each match is a struct of ``dice``, ``license``, ``terms`` and ``passage``. A passage is
        assigned to its most similar template, and each license appears once, with its best passage.
        Ties go to the name that sorts last. Null or empty text has no matches.
        """

        def scan(document: Column) -> Column:
            splits = (
                F.split(document, pattern) for pattern in _BOUNDARY_PATTERNS.values()
            )
            passages = F.array_distinct(F.concat(F.array(document), *splits))
            candidates = F.when(
                self._has_cue(document), F.filter(passages, lambda p: self._has_cue(p))
            )
            best_matches = F.transform(
                candidates.otherwise(F.array()), lambda passage: self._closest(passage)
            )
            return let(
                F.sort_array(F.array_compact(best_matches), asc=False),
                _deduplicate_by_license,
            )

        return let(sanitise_text(text), scan)

    def _has_cue(self, text: Column) -> Column:
        return F.exists(_extract_words(text), lambda word: word.isin(self._cues))

    def _closest(self, passage: Column) -> Column:
        def find_best_match(passage_bigrams: Column) -> Column:
            def dice(overlap: Column, template: Column) -> Column:
                return (
                    2
                    * overlap
                    / (F.size(passage_bigrams) + F.size(template["bigrams"]))
                )

            def within_size_bounds(template: Column) -> Column:
                max_overlap = F.least(
                    F.size(passage_bigrams), F.size(template["bigrams"])
                )
                return dice(max_overlap, template) >= self._threshold

            def score_template(template: Column) -> Column:
                overlap = F.size(
                    F.array_intersect(template["bigrams"], passage_bigrams)
                )
                return F.struct(
                    dice(overlap, template).alias("dice"),
                    template["license"].alias("license"),
                    template["terms"].alias("terms"),
                    passage.alias("passage"),
                )

            scores = F.transform(
                F.filter(self._templates, within_size_bounds), score_template
            )
            return F.array_max(
                F.filter(scores, lambda match: match["dice"] >= self._threshold)
            )

        return let(bigrams(passage), find_best_match)

    def _cue_words(self, template_bigrams: Sequence[str]) -> set[str]:
        """Select keywords, longest first, until the bigrams without them can't reach the threshold."""
        keywords, remaining = set(), [
            bigram.split() for bigram in template_bigrams if bigram.strip()
        ]
        while (
            2 * len(remaining) / (len(remaining) + len(template_bigrams))
            >= self._threshold
        ):
            keywords.add(
                max((word for bigram in remaining for word in bigram), key=len)
            )
            remaining = [bigram for bigram in remaining if keywords.isdisjoint(bigram)]
        return keywords


def bigrams(text: Column) -> Column:
    """Return the distinct bigrams of normalised words, padding both ends with an empty token."""
    replacements = typed_literal(_WORD_REPLACEMENTS, "map<string, string>")
    padding = F.array(F.lit(""))
    words = F.array_remove(
        F.transform(_extract_words(text), lambda w: F.coalesce(replacements[w], w)), ""
    )

    def build_bigrams(tokens: Column) -> Column:
        left_words = F.concat(padding, tokens)
        right_words = F.concat(tokens, padding)
        return F.zip_with(
            left_words, right_words, lambda left, right: F.concat_ws(" ", left, right)
        )

    return F.array_distinct(let(words, build_bigrams))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _deduplicate_by_license(matches: Column) -> Column:
    names = matches["license"]
    return F.transform(
        F.array_distinct(names),
        lambda n: F.element_at(matches, F.array_position(names, n).cast("int")),
    )
