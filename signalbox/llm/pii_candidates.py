"""Column expressions that extract candidate PII spans along with their format and context features.

Every pattern is possessive and only matches from the start of a run of its characters, so a scan takes linear time
and constant stack space on any input.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalbox.llm.columns import let, running

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret")


class CandidateGenerator(NamedTuple):
    kind: str
    pattern: str


# Matches of these patterns that pass validation in ``_is_certain`` count as PII without model scoring.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)
_SPELLED_AT, _SPELLED_DOT = (rf" ?[\[(](?i:{word})[\])] ?" for word in ("at", "dot"))
_AREA_CODE_PATTERN = r"(?:\([0-9]{2,5}\) ?|[0-9](?<![0-9]{2})[0-9]{1,4}+[ ./-])"
GENERATORS = (
    *BASE_GENERATORS,
    CandidateGenerator(
        "email",
        rf"(?<![\w.%+-])[\w.%+-]++{_SPELLED_AT}[\w-]++(?:(?:\.|{_SPELLED_DOT})[\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9A-Fa-f](?<![\w:].)[0-9A-Fa-f]{0,3}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
    ),
    CandidateGenerator(
        "card", r"[0-9](?<![0-9]{2})[0-9]{3}(?:[ -]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", _AREA_CODE_PATTERN + r"[0-9]{2,8}+(?:[ .-][0-9]{2,4}+){0,3}+"
    ),
    CandidateGenerator(
        "iban", r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3}+)?"
    ),
    CandidateGenerator(
        "national_id", r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{16,}+={0,2}+",
    ),
)
# Every generator needs at least one of these characters to match.
_PREFILTER_PATTERN = r"[0-9@:(\[]"
_MIN_CANDIDATE_LENGTH = len("a@b.c")
_CONTEXT_BEFORE, _CONTEXT_AFTER = 28, 10

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "login from", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "transfer to", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social security", "national id", "taxpayer"),
    "secret": ("token", "key", "secret", "password", "bearer", "passwort", "clave"),
}
# Keywords that precede a non-PII number or code, and units that follow one.
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "item",
    "isbn",
    "version",
    "build",
    "section",
    "pages",
    "total",
    "price",
    "date",
    "timestamp",
    "commit",
    "checksum",
    "sha",
    "md5",
    "uuid",
    "file",
)
UNITS = ("km", "kg", "ms", "bytes", "eur", "usd", "people")

_CHAR_CLASS_PATTERNS = {
    "digits": "[0-9]",
    "lower": "[a-z]",
    "upper": "[A-Z]",
    "not_hex": "[g-zG-Z]",
    "spaces": " ",
    "hyphens": "-",
    "dots": r"\.",
    "colons": ":",
    "slashes": "/",
    "brackets": r"[\[(]",
    "digit_groups": "[0-9]+",
    "long_words": "[a-z]{5,}",
}
_FORMAT_PATTERNS = {
    "date": r"^(?:(?:19|20)\d\d[./-][01]\d[./-][0-3]\d|[0-3]\d[./-][01]\d[./-](?:19|20)\d\d)\b",
    "years": r"^(?:19|20)\d\d[ /-](?:19|20)\d\d$",
    "thousands": r"^[1-9]\d{0,2}(?:[ .]\d{3})++$",
    "leading_zero": r"^\(?0",
}


def candidates(text: Column) -> Column:
    """Return an array of structs: ``kind`` (an index into ``KINDS``), ``start``, ``end``, ``certain``, ``features``.

    Each generator yields its leftmost non-overlapping matches, but matches from different generators may overlap.
    Offsets are zero-based code point positions, and ``end`` is exclusive.
    """

    def extract_candidates(full_text: Column) -> Column:
        matches = F.concat(*(_matches(full_text, i) for i in range(len(GENERATORS))))
        return F.transform(
            F.when(full_text.rlike(_PREFILTER_PATTERN), matches).otherwise(F.array()),
            _featurize_match,
        )

    return let(text, extract_candidates)


def _matches(text: Column, generator_index: int) -> Column:
    """Return one generator's matches. Spark reports no match offsets, so they are summed from match and gap lengths."""
    kind, pattern = GENERATORS[generator_index]

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(generator_index).alias("generator"),
                F.lit(KINDS.index(kind)).alias("kind"),
                end.alias("end"),
                values[i].alias("value"),
                F.lower(F.right(gaps[i], F.lit(_CONTEXT_BEFORE))).alias("before"),
                F.lower(F.left(gaps[i + 1], F.lit(_CONTEXT_AFTER))).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        matches = F.transform(
            running(segment_lengths, lambda acc, x: acc + x), build_match
        )
        return F.filter(
            matches, lambda match: F.length(match.value) >= _MIN_CANDIDATE_LENGTH
        )

    def locate_if_nonempty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_nonempty)


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(char: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, char)
            .otherwise(F.translate(char, "123456789", "246813579"))
            .cast("int")
        )

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


def _is_certain(match: Column) -> Column:
    digits = F.regexp_replace(match.value, "[^0-9]", "")
    checks = {
        "email": F.lit(True),
        "ip": F.forall(
            F.split(match.value, r"\."),
            lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
        ),
        "card": _passes_luhn(digits),
        "phone": F.length(digits).between(9, 15),
    }
    base_checks = (
        F.when(match.generator == i, checks[generator.kind])
        for i, generator in enumerate(BASE_GENERATORS)
    )
    return F.coalesce(*base_checks, F.lit(False))


def _build_keyword_pattern(keywords: tuple[str, ...]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})"


def _featurize_match(match: Column) -> Column:
    value = match.value
    before = match.before
    after = match.after
    keyword_checks = (
        F.when(
            match.kind == i,
            before.rlike(_build_keyword_pattern(CONTEXT_KEYWORDS[kind])),
        )
        for i, kind in enumerate(KINDS)
    )
    features = (
        *(match.kind == i for i in range(len(KINDS))),
        match.generator < len(BASE_GENERATORS),
        F.length(value),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        _passes_luhn(F.regexp_replace(value, "[^0-9]", "")),
        *(
            F.regexp_count(value, F.lit(pattern))
            for pattern in _CHAR_CLASS_PATTERNS.values()
        ),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS.values()),
        F.coalesce(*keyword_checks),
        before.rlike(_build_keyword_pattern(NON_PII_KEYWORDS)),
        before.rlike(r"(?:[\p{L}0-9+]|[\p{L}0-9][.,:/_-]|[0-9)] )\z"),
        after.rlike(r"^(?:[\p{L}0-9]|[.,:/_-][\p{L}0-9]| [0-9])"),
        after.rlike(rf"^ ?{_build_keyword_pattern(UNITS)}"),
    )
    return F.struct(
        match.kind.alias("kind"),
        (match.end - F.length(value)).alias("start"),
        match.end.alias("end"),
        _is_certain(match).alias("certain"),
        F.array(*(feature.cast("double") for feature in features)).alias("features"),
    )
