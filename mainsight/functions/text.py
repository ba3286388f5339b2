"""Column functions for trimming, normalizing and matching manually entered text."""

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, including non-breaking spaces.
_SPACES = (0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000)
_TABS_AND_LINE_ENDS = (*range(0x09, 0x0E), 0x85, 0x2028, 0x2029)
WHITE_SPACE = "".join(map(chr, _SPACES + _TABS_AND_LINE_ENDS))

# Unicode blocks that contain accented Latin, Greek and Cyrillic letters.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0250), range(0x0386, 0x0500), range(0x1E00, 0x1F00))
_BASE_LETTERS = {
    letter: parts[0]
    for block in _ACCENTED_BLOCKS
    for letter in map(chr, block)
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}

_NO_MATCH = "(?!)"


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's built-in `trim` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return F.nullif(trim_whitespace(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return F.coalesce(trim_whitespace(text), F.lit("")) == ""


def placeholders_to_null(text: Column, placeholders: Iterable[str]) -> Column:
    """Return null if the lowercased text is empty or matches one of an export's missing-value placeholders."""
    return F.when(~F.lower(text).isin("", *placeholders), text)


def strip_quotes(field: Column | str) -> Column:
    """Trim whitespace, then strip leading and trailing double quotes."""
    return F.btrim(trim_whitespace(field), F.lit('"'))


def normalize_case_and_whitespace(text: Column | str) -> Column:
    """Trim and lowercase the text, collapsing consecutive whitespace to a single space. Accents are preserved."""
    return F.lower(F.regexp_replace(trim_whitespace(text), r"(?U)\s+", " "))


def folded(text: Column | str) -> Column:
    """Normalize case and whitespace and strip accents, handling both precomposed characters and combining marks."""
    translated = F.translate(
        normalize_case_and_whitespace(text),
        "".join(_BASE_LETTERS),
        "".join(_BASE_LETTERS.values()),
    )
    return F.regexp_replace(translated, r"\p{Mn}", "")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return true if the text contains any of `substrings`."""
    return text.rlike("|".join(map(re.escape, substrings)) or _NO_MATCH)


def join_or_null(string_array: Column, separator: str) -> Column:
    """Concatenate the array's non-null elements with `separator`, or return null if there are none."""
    return F.when(
        F.exists(string_array, F.isnotnull), F.array_join(string_array, separator)
    )
