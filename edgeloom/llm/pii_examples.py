"""Synthetic labeled training sentences, for users who have no annotated data of their own.

All values are fake: template placeholders are filled deterministically from hashes of the row id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.columns import typed_literal, let
from edgeloom.llm.pii_candidates import luhn_remainder

# The character set for each placeholder. A trailing "!" is a Luhn check digit.
_PLACEHOLDERS = {
    "#": "0123456789",
    "^": "23456789",
    "~": "01234",
    "%": "0123456789abcdef",
    "*": "abcdefghijklmnopqrstuvwxyz",
}

_NEUTRAL_PREFIXES = [
    "",
    "***** **** ",
    "*** ******, ",
    "****.\n",
    "****** ** | ",
    "**** the ***** ",
]
_SUFFIXES = ["", ".", " ***** ***", ", *** *****", "\n*****", ". ****", " | ****", ")"]

_EMAIL_TEMPLATES = [
    "****ü***@*****.de",
    "é*****.****@******.fr",
    "***.****@***ñ**.es",
    "*****##@****.*****.com",
    "****** @ ******.org",
    "***** [at] ****** [dot] com",
    "***.*****(at)*****.net",
    "****** at ***** dot org",
    "**** dot ***** at **** dot *** dot edu",
]
_IP_TEMPLATES = [
    "1##.##.2~#.#",
    "##[.]1##[.]#[.]2~#",
    "1##.##.1##[.]##",
    "##(.)##(.)1##(.)#",
    "1## dot ## dot # dot 1##",
    "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
    "2%%%:%%%:%%:%:%%%%:%%%:%%%%:%",
    "2%%%:%%%::%%%%:%%",
    "fe80::%%%%:%%%%:%%%%:%%%%",
]
_CARD_TEMPLATES = [
    "4##############!",
    "5##############!",
    "37############!",
    "4### #### #### ###!",
    "5###-####-####-###!",
    "6###.####.####.###!",
    "34## ###### ####!",
    "###############!",
]
_PHONE_TEMPLATES = [
    "(^##) ^##-####",
    "^##-^##-####",
    "^##.^##.####",
    "+1 (###) ###-####",
    "+4# ## #### ####",
    "0^# #### ####",
    "0^ ## ## ## ##",
    "0^##/#######",
    "(0^#) #######",
]
# Whether these values are PII depends on their context.
_BARE_PHONE_TEMPLATES = [
    "^#########",
    "^##-####",
    "^## ### ###",
    "^## ## ## ##",
    "0^########",
]
_MISTYPED_CARD_TEMPLATES = [
    "4### #### #### ####",
    "5###-####-####-####",
    "4###############",
]
_NON_PII_TEMPLATES = [
    "20##-0^-~#",
    "~#.0^.19##",
    "0^/~#/20##",
    "19##-20##",
    "19## - 20##",
    "20##-0^-~# 1#:~#:~#",
    "1#:~#:~#",
    "^ ### ###",
    "^#.###.###",
    "#.#######",
    "####.####",
    "## ## # ## #",
    "# # # # # # #",
    "^.#.# (20##)",
    "9##.^##.#.7##",
    "#.#.##.#.##",
    "978-#-###-#####-#",
    "1############",
    "%%:%%:%%:%%:%%:%%",
    "***::*****",
    "%%%%a########b%%%%%",
    "c##############d%%",
    "%%%%%%%%-####-####-####-############",
    "########f%%%%%%%",
    "%%%%%%%%e0^#######",
    "*****@#.##.#",
    "**** at *** dot *******",
]
_NON_PII_PREFIXES = [
    "Order ",
    "invoice no. ",
    "Tracking number: ",
    "serial ",
    "id=",
    "Ref: ",
]

# Each spec is (PII kind or None for non-PII, value templates, prefix templates).
_EXAMPLE_SPECS = [
    (
        "email",
        _EMAIL_TEMPLATES,
        [*_NEUTRAL_PREFIXES, "E-mail: ", "write to ", "Contact "],
    ),
    ("ip", _IP_TEMPLATES, [*_NEUTRAL_PREFIXES, "IP ", "login from ", "the server at "]),
    ("card", _CARD_TEMPLATES, [*_NEUTRAL_PREFIXES, "Visa ", "card number: "]),
    (
        "card",
        _MISTYPED_CARD_TEMPLATES,
        ["Visa ", "credit card no. ", "Kreditkarte: ", "tarjeta "],
    ),
    ("phone", _PHONE_TEMPLATES, [*_NEUTRAL_PREFIXES, "Tel. ", "call me on "]),
    (
        "phone",
        _BARE_PHONE_TEMPLATES,
        ["Phone: ", "call us at ", "mobile ", "Telefon ", "teléfono: "],
    ),
    (
        None,
        _NON_PII_TEMPLATES,
        [*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES, "from ", "call on ", "version "],
    ),
    (None, _NON_PII_TEMPLATES, _NEUTRAL_PREFIXES),
    (
        None,
        [*_BARE_PHONE_TEMPLATES, *_MISTYPED_CARD_TEMPLATES, "#" * 14, "#" * 16],
        [*_NEUTRAL_PREFIXES, *_NON_PII_PREFIXES],
    ),
    (None, ["^##-^##-####", "0^##/#######", "0^# #### ####"], _NON_PII_PREFIXES),
]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` rows with ground-truth PII ``spans``, deterministic for a given seed."""

    def choose(options: Column, *salt: Column) -> Column:
        return options[
            F.pmod(F.xxhash64(F.lit(seed), "id", *salt), F.size(options)).cast("int")
        ]

    def render_template(templates: Column, salt: str) -> Column:
        charsets = {
            placeholder: list(charset) for placeholder, charset in _PLACEHOLDERS.items()
        }
        lookup = typed_literal(charsets, "map<string, array<string>>")
        chars = F.split(choose(templates, F.lit(salt)), "")
        filled = F.transform(
            chars, lambda c, i: F.coalesce(choose(lookup[c], F.lit(salt), i), c)
        )
        return F.array_join(filled, "")

    def with_check_digit(value: Column) -> Column:
        remainder = luhn_remainder(F.concat(value, F.lit("0")))
        return F.replace(value, F.lit("!"), ((10 - remainder) % 10).cast("string"))

    specs = typed_literal(
        [dict(zip(("kind", "formats", "openings"), spec)) for spec in _EXAMPLE_SPECS],
        "array<struct<kind: string, formats: array<string>, openings: array<string>>>",
    )
    spec = choose(specs)
    parts_df = spark.range(count).select(
        spec["kind"].alias("kind"),
        render_template(spec["openings"], "opening").alias("opening"),
        let(render_template(spec["formats"], "value"), with_check_digit).alias("value"),
        render_template(F.lit(_SUFFIXES), "ending").alias("ending"),
    )
    span_expr = (
        "struct(kind, length(opening) AS start, length(opening || value) AS end)"
    )
    return parts_df.selectExpr(
        "opening || value || ending AS text",
        f"filter(array({span_expr}), s -> kind IS NOT NULL) AS spans",
    )
