"""High-recall generators of candidate personal data spans, and the features used to classify them.

The patterns use possessive quantifiers and only start matching at the beginning of a run of their characters. They
match the same text as their backtracking equivalents, but in linear time and without recursion, regardless of the
length of the text or of a digit run.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from mainsight.llm.expressions import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")

_CONTEXT_BEFORE, _CONTEXT_AFTER = 32, 12

# Keywords for secrets are common words, so they only count immediately before the value.
_SECRET_NAMES = (
    r"passw(?:or[dt]|d)|passphrase|\bpwd|mot de passe|contraseña|secret|token|bearer"
    r"|(?:api|access|auth|private|secret)[ _-]?key"
)
_ASSIGNMENT_PATTERN = r"""["']?(?: is| ist| est| es)? ?[:=]? ?["']?\z"""

# Context keywords for each kind in English, German, French and Spanish, followed by keywords for non-PII values.
_CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|kontakt|courriel|correo",
    "ip": r"\bip|host|server|address|client|adresse|dirección",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|\bcall|mobil|\bfax|\bcell|handy|llam",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "national_id": r"\bssn|social|\btax|passport|ausweis|\bdni",
    "secret": rf"(?:{_SECRET_NAMES}){_ASSIGNMENT_PATTERN}",
}
_NON_PII_KEYWORDS = r"order|invoice|isbn|version|serial|commit|\bsha|\bmd5|checksum|\bsku|\bref|total|ticket|track|page"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "123456789", "246813579"))
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number mod 97 is 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return (
            remainder * F.when(char <= "9", 10).otherwise(100)
            + F.conv(char, 36, 10).cast("int")
        ) % 97

    chars = F.split(
        F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)$", "$2$1"), ""
    )
    return F.when(
        value.rlike("^[0-9A-Z ]{15,42}$"),
        F.aggregate(chars, F.lit(0), update_remainder) == 1,
    ).otherwise(False)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans of one `kind` from the leftmost non-overlapping matches of `pattern`.

    `hint` is a cheaper prefilter regex that must occur in every match. Matches that satisfy `is_certain` are treated
    as personal data regardless of the model's prediction.
    """

    kind: str
    hint: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: F.lit(False)


_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_SPELLED_AT = r"[\[({](?i:at)[\])}]"
_SPELLED_DOT = r"[\[({](?i:dot)[\])}]"
_DIGIT = "[0-9]"
_NO_DIGIT_BEFORE = "(?<![0-9])"
_NO_DIGIT_AFTER = "(?![0-9])"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "email",
        _SPELLED_AT,
        rf"(?<!{_MAILBOX}){_MAILBOX}++ ?{_SPELLED_AT} ?{_LABEL}(?:(?:\.| ?{_SPELLED_DOT} ?){_LABEL})++",
    ),
    CandidateGenerator(
        "ip", _DIGIT, _NO_DIGIT_BEFORE + r"[0-9]++(?:\.[0-9]++){3}", _is_ip
    ),
    CandidateGenerator("card", _DIGIT, "[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator(
        "card",
        _DIGIT,
        _NO_DIGIT_BEFORE
        + r"[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}"
        + _NO_DIGIT_AFTER,
    ),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "phone",
        _DIGIT,
        _NO_DIGIT_BEFORE
        + r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,4}\) ?)?(?:[0-9]{1,5}(?:[ ./-][0-9]{2,8}){1,4}|[0-9]{9,12})"
        + _NO_DIGIT_AFTER,
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b",
    ),
    CandidateGenerator(
        "national_id",
        _DIGIT,
        _NO_DIGIT_BEFORE + r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}" + _NO_DIGIT_AFTER,
    ),
    CandidateGenerator("secret", _DIGIT, r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{16,}+"),
    CandidateGenerator("secret", "AKIA", r"\bAKIA[A-Z]{16}\b"),
    CandidateGenerator(
        "ip", "[:=]", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "secret", "[:=]", r"""(?<=[:=]|[:=][ "']|[:=] ["'])[^\s"',;]{5,}[^\s"',;.]"""
    ),
)


def candidate_spans(text: Column) -> Column:
    """Return an array of candidate spans, which may overlap.

    Each span has `kind`, `start`, `end` (code point offsets, end exclusive), `is_certain` and `features`.
    """
    matches_by_hint = [
        F.when(
            text.rlike(hint),
            _concat_arrays(
                [_find_matches(text, generator) for generator in generators]
            ),
        )
        for hint, generators in groupby(
            CANDIDATE_GENERATORS, key=lambda generator: generator.hint
        )
    ]

    def to_candidate(match: Column) -> Column:
        span_fields = (
            match[name].alias(name) for name in ("kind", "start", "end", "is_certain")
        )
        return F.struct(
            *span_fields,
            F.array(*(value.cast("int") for value in _extract_features(match))).alias(
                "features"
            ),
        )

    return F.transform(_concat_arrays(matches_by_hint), to_candidate)


def _concat_arrays(arrays: list[Column]) -> Column:
    return F.flatten(F.array_compact(F.array(*arrays)))


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return the matches with their offsets and surrounding context, or null if there are none.

    Spark has no function that returns all match offsets, so they are derived from the lengths of the matches and of
    the gaps between them.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda end, i: F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                generator.is_certain(values[i]).alias("is_certain"),
                values[i].alias("value"),
                F.lower(F.right(gaps[i], F.lit(_CONTEXT_BEFORE))).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_AFTER)).alias("after"),
            ),
        )

    def build_matches_or_null(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            let(
                F.split(text, generator.pattern),
                lambda gaps: build_matches(values, gaps),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_matches_or_null
    )


def _extract_features(match: Column) -> list[Column]:
    kind, value, before, after = (
        match[name] for name in ("kind", "value", "before", "after")
    )
    char_classes = ("[0-9]", "[a-z]", "[A-Z]", " ", r"\.", "-", ":", "/", "_")
    char_counts = [
        F.regexp_count(value, F.lit(char_class)) for char_class in char_classes
    ]
    shape_patterns = (
        r"^[+(0]",
        r"^[0-9a-f]+$",
        r"^[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}$",
        r"^[12][0-9]{3}[./-][0-9]{2}[./-][0-9]{2}\b|^[0-9]{1,2}[./-][0-9]{2}[./-][12][0-9]{3}\b",
        r"^(?:AKIA|gh[pos]_|sk[-_]|xox[abp]-)",
        r"^\P{L}*+\p{L}\p{Ll}*+(?:[\P{L}&&\D]++\p{L}\p{Ll}*+|\p{Lu}\p{Ll}{2,}+)*+[\P{L}&&\D]*+$",
        r"[(\[{<>}\])]",
    )
    format_features = [
        F.length(value),
        *char_counts,
        *(value.rlike(pattern) for pattern in shape_patterns),
        _is_card(value),
        _is_iban(value),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(kind == name, before.rlike(keywords))
                for name, keywords in _CONTEXT_KEYWORDS.items()
            )
        ),
        before.rlike(_NON_PII_KEYWORDS),
        before.rlike(rf"\bkey{_ASSIGNMENT_PATTERN}"),
        before.rlike(r"""[:=] ?["']?\z"""),
        before.rlike(r"(?:[\w/#$€]|\w[.-])\z"),
        after.rlike(r"^(?:[\w/@%]|[.-]\w)"),
    ]
    return [*(kind == name for name in KINDS), *format_features, *context_features]
