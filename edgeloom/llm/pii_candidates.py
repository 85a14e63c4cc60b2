"""Regex patterns that generate candidate PII spans, and the features used to score them.

Every pattern runs in linear time without stack growth on any input: quantifiers are possessive or
bounded, and a match can't start inside the run of characters that a failed attempt just scanned.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgeloom.llm.columns import prefix_scan

PII_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_LENGTH = 40


class PiiPattern(NamedTuple):
    """A regex for one kind of PII, applied only to texts that match the cheap ``hint`` prefilter."""

    kind: str
    hint: str
    pattern: str


# Canonical formats. A match that passes validation for its kind is PII regardless of context.
STRICT_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiPattern("ip", r"\d", r"(?<!\d)\d++\.\d++\.\d++\.\d++"),
    PiiPattern("card", r"\d", r"\d(?:[ -]?\d)++"),
    PiiPattern("phone", r"\d", r"\+\d[ ().\d-]+\d"),
)

# High-recall patterns, which overlap one another and produce many false positives.
LOOSE_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]{1,64}+ ?@ ?[\p{L}\d-]{1,63}+(?:\.[\p{L}\d-]{1,63}+){1,6}+",
    ),
    PiiPattern(
        "email",
        r"[\[(](?i:at)[\])]| (?i:dot) ",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: dot \w{1,30}+)?(?: ?[\[(]at[\])] ?| at )[\w-]{1,63}+"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}+){1,6}+",
    ),
    PiiPattern(
        "ip", r"\d", r"(?<!\d)\d{1,3}+(?:(?:\.|\[\.\]|\(\.\)| dot )\d{1,3}+){3}"
    ),
    PiiPattern(
        "ip", ":", r"(?<![\p{XDigit}:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}+"
    ),
    PiiPattern("card", r"\d", r"\d(?<!\d\d)\d{12,18}+(?!\d)"),
    PiiPattern(
        "card",
        r"\d",
        r"\d(?<!\d\d)\d{3}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}+)(?!\d)",
    ),
    PiiPattern("phone", r"\d", r"[+(\d](?<!\d.)[\d ()./-]{5,18}\d(?!\d)"),
    PiiPattern(
        "phone",
        r"\d",
        r"(?=[+(\d])(?:\+\d{1,3} )?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",
    ),
)

# Context keywords that typically precede each kind of PII, and those that precede non-PII numbers.
_PII_CONTEXT_PATTERNS = {
    "email": "e-?mail|mail|write|contact|reach|courriel|correo",
    "ip": "ip|ipv[46]|host|server|client|address|login|from",
    "card": "card|visa|mastercard|amex|credit|debit|paid|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|text|telefon|téléphone|teléfono|móvil",
}
_NON_PII_CONTEXT_PATTERN = (
    "order|invoice|isbn|sku|serial|tracking|ticket|ref|reference|id|version|build|release|section|"
    "page|pages|total|price|amount|timestamp|hash|commit|token|mac"
)

# Format patterns applied to the matched text. Each produces one binary feature.
_FORMAT_PATTERNS = (
    r"^\+",
    r"^\(?0",
    r"^[3-6]",
    r"\(\d{2,5}\)",
    r"(?<!\d)\d{3}\)?[ .-]?\d{3}[ .-]\d{4}$",
    r"^(?:19|20)\d\d[ ./-]|[ ./-](?:19|20)\d\d$",
    r"^\d+\.\d+$|^[1-9]\d{0,2}(?:[ .]\d{3})+$",
    r"^(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\D+|$)){4}$",
    r"::",
    r"\p{XDigit}{3,4}:",
    r"[\[(](?:\.|at|dot)[\])]",
    r"(?i)\W(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$",
)


def find_matches(text: Column, patterns: Sequence[PiiPattern]) -> Column:
    """Return each pattern's leftmost non-overlapping matches, in pattern order.

    Each match has a ``kind``, ``start`` and ``end`` offsets in code points, a pattern index
    (``generator``), a ``value``, and the context ``before`` and ``after`` it. Offsets are computed
    from the lengths of the matches and the gaps between them, which avoids rescanning the text.
    """

    def extract_segments(pii_pattern: PiiPattern) -> Column:
        segments = F.struct(
            F.lit(pii_pattern.kind).alias("kind"),
            F.regexp_extract_all(text, F.lit(pii_pattern.pattern), 0).alias("values"),
            F.split(text, pii_pattern.pattern).alias("gaps"),
        )
        return F.when(
            text.rlike(pii_pattern.hint) & text.rlike(pii_pattern.pattern), segments
        )

    def locate_matches(segments: Column, pattern_index: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]
        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(offset_deltas, add),
            lambda end, i: F.struct(
                segments["kind"].alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                pattern_index.alias("generator"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_LENGTH)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_LENGTH)).alias("after"),
            ),
        )

    return F.flatten(
        F.array_compact(
            F.transform(F.array(*map(extract_segments, patterns)), locate_matches)
        )
    )


def passes_check(match: Column) -> Column:
    """Return whether a strict match passes the range, length and checksum validation for its kind."""
    value = match["value"]
    digits = _extract_digits(match["value"])
    is_valid_ip = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    is_valid_card = F.when(
        F.length(digits).between(13, 19), luhn_remainder(digits) == 0
    )
    is_valid = (
        F.when(match["kind"] == "ip", is_valid_ip)
        .when(match["kind"] == "card", is_valid_card)
        .when(match["kind"] == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )
    return F.coalesce(is_valid, F.lit(False))


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit(r"\d"), 0)
    weighted = F.transform(
        reversed_digits, lambda digit, i: digit.cast("int") * (i % 2 + 1)
    )
    return (
        F.aggregate(
            weighted, F.lit(0), lambda total, x: total + x - 9 * (x > 9).cast("int")
        )
        % 10
    )


def extract_match_features(match: Column) -> Column:
    """Return small integer features describing a loose match's format and surrounding context."""
    value = match["value"]
    digits = _extract_digits(match["value"])
    left_context = F.lower(match["before"])

    def preceded_by(keywords: str) -> Column:
        return left_context.rlike(
            rf"(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^\n]{{0,20}}\z"
        )

    has_keyword = F.coalesce(
        *(
            F.when(match["kind"] == k, preceded_by(w))
            for k, w in _PII_CONTEXT_PATTERNS.items()
        )
    )
    features = [
        match["generator"],
        F.length(value),
        F.length(digits),
        F.regexp_count(value, F.lit(r"[\p{L}\d]+")),
        luhn_remainder(digits) == 0,
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
        has_keyword,
        preceded_by(_NON_PII_CONTEXT_PATTERN),
        left_context.rlike(r"(?:[\p{L}\d_/]|[\p{L}\d][.-])\z"),
        match["after"].rlike(r"^(?:[\p{L}\d_]|[.-][\p{L}\d])"),
    ]
    return F.array(*(feature.cast("int") for feature in features))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")
