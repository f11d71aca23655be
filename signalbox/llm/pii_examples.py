"""Synthetic labelled sentences for bootstrapping a PII model when no annotated data is available.

Template placeholders: # is a digit, ^ a non-zero digit, ~ a lowercase letter, ! an uppercase letter, % a
lowercase hex digit, & an uppercase hex digit, and * any letter or digit.
"""

import string
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, UNITS

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.digits[1:],
    "~": string.ascii_lowercase,
    "!": string.ascii_uppercase,
    "%": string.digits + "abcdef",
    "&": string.digits + "ABCDEF",
    "*": string.digits + string.ascii_letters,
}

# Templates that are PII even without a context keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~.~~~~~@~~~~~.example",
        "~~~~~ [at] ~~~~~~ [dot] example",
        "~~~.~~~#(at)~~~~.example",
    ),
    "ip": (
        "1##.^#.#.1##",
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%",
        "2001:db8::%%%%:%%",
        "fe80::%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "#" * 16,
        "^### #### #### ####",
        "^###-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "+^ (###) ###-####",
        "+^# ## #### ####",
        "(^##) ###-####",
        "^##-###-####",
        "^##.###.####",
        "0^ ## ## ## ##",
        "0^# #### ####",
        "0^##/#######",
    ),
    "iban": (
        "!!## #### #### #### #### ##",
        "!!## !!!! #### #### #### ##",
        "!!" + "#" * 20,
    ),
    "national_id": ("###-##-####",),
    "secret": ("~~_~~~~_" + "*" * 24, "~~~_" + "*" * 36, "*" * 40, "*" * 43 + "="),
}
# Templates that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("^" + "#" * 12, "^" + "#" * 13),
    "phone": ("^##-####", "^## ### ###"),
    "national_id": ("#" * 9,),
    "secret": (
        "%" * 32,
        "%" * 40,
        "&" * 40,
        "%" * 64,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "*" * 16,
    ),
}
# Templates that match a candidate generator but are never PII.
_NON_PII_TEMPLATES = (
    "20##-0^-1#",
    "1#.0^.19##",
    "19##-20##",
    "20##-0^-2# 1#:3#:4#",
    "1#:2#:0#",
    "^####",
    "^######",
    "^#.####",
    "^ ### ###",
    "^.###.###.###",
    "978-#-###-#####-#",
    "^.#.^###.#",
    "^# ^# ^# ^# ^# ^# ^#",
    "0." + "#" * 16,
    "^" + "#" * 21,
    "~~~~~~-~~~~~-~~~~~~~-20##",
    "~~~~~/~~~~~~~/20##/~~~~~",
    "!~~~~~!~~~~~#!~~~~~",
    "~~~~~~_~~~~~~~_v#",
)
# Otherwise unambiguous templates that are not PII after a keyword such as "order".
_HARD_NEGATIVE_TEMPLATES = ("#" * 16, "^##-###-####")
_KEYWORD_SEPARATORS = (" ", ": ", " is ", ' = "', "=", " no. ")
_BOUNDARY_DELIMITERS = (" ", ". ", ", ", "\n", " | ", "! ")


def generate_synthetic_examples(spark: SparkSession, n_rows: int = 24_000) -> DataFrame:
    """Generate ``n_rows`` deterministic rows of ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end``."""
    no_keywords = ("",)
    specs = [
        *(
            (kind, template, keywords)
            for kind, templates in _UNAMBIGUOUS_TEMPLATES.items()
            for template in templates
            for keywords in (CONTEXT_KEYWORDS[kind], no_keywords)
        ),
        *(
            (kind, template, CONTEXT_KEYWORDS[kind])
            for kind, templates in _AMBIGUOUS_TEMPLATES.items()
            for template in templates
        ),
        *(
            ("", template, keywords)
            for template in chain(*_AMBIGUOUS_TEMPLATES.values(), _NON_PII_TEMPLATES)
            for keywords in (NON_PII_KEYWORDS, no_keywords)
        ),
        *(("", template, NON_PII_KEYWORDS) for template in _HARD_NEGATIVE_TEMPLATES),
    ]
    spec = F.split(
        _random_choice(
            [
                "\t".join((kind, template, *keywords))
                for kind, template, keywords in specs
            ],
            "recipe",
        ),
        "\t",
    )
    specs_df = spark.range(n_rows, numPartitions=4).select("id", spec.alias("recipe"))
    kind = F.col("recipe")[0]
    template = F.col("recipe")[1]
    keyword = F.get("recipe", 2 + _random_index(F.size("recipe") - 2, F.lit("cue")))
    prefix = F.when(
        keyword == "", _random_choice(_BOUNDARY_DELIMITERS, "edge")
    ).otherwise(
        F.concat(F.lit(" "), keyword, _random_choice(_KEYWORD_SEPARATORS, "joint"))
    )
    unit = F.when(
        (kind == "") & (_random_index(F.lit(4), F.lit("unit")) == 0),
        F.concat(F.lit(" "), _random_choice(UNITS, "which")),
    )
    parts_df = specs_df.select(
        kind.alias("kind"),
        F.concat(_fill_template(F.lit("~~~~ ~~~~~~"), "before"), prefix).alias(
            "before"
        ),
        _fill_template(template, "value").alias("value"),
        F.concat_ws(
            "",
            unit,
            _random_choice((*_BOUNDARY_DELIMITERS, '" '), "end"),
            _fill_template(F.lit("~~~~~"), "after"),
        ).alias("after"),
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.when(F.col("kind") != "", F.array(span)).otherwise(F.array())
    return parts_df.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )


def _random_index(n_options: Column, *salt: Column) -> Column:
    return F.pmod(F.xxhash64("id", *salt), n_options).cast("int")


def _random_choice(options: list[str] | tuple[str, ...], salt: str) -> Column:
    return F.get(F.lit(list(options)), _random_index(F.lit(len(options)), F.lit(salt)))


def _fill_template(template: Column, salt: str) -> Column:
    alphabets = F.create_map(
        *(F.lit(text) for entry in _PLACEHOLDER_ALPHABETS.items() for text in entry)
    )

    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, char), char)
        return F.substring(
            alphabet,
            1 + _random_index(F.length(alphabet), F.lit(salt), index),
            F.lit(1),
        )

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")
