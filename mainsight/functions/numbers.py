"""Number parsing for manually entered values and French-locale exports, plus safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mainsight.functions.text import trim_whitespace

# Validate before casting, because Spark's cast also accepts `nan`, `inf` and `12d`.
_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_THOUSANDS_SEPARATORS = (" ", "\N{NO-BREAK SPACE}", "\N{NARROW NO-BREAK SPACE}")


def normalize_number_text(text: Column | str) -> Column:
    """Normalize a French- or English-formatted number, e.g. `1 234,5` to `1234.5`. Return null if invalid."""
    cleaned = trim_whitespace(text)
    for separator in _THOUSANDS_SEPARATORS:
        cleaned = F.replace(cleaned, F.lit(separator))
    return F.regexp_substr(
        F.replace(cleaned, F.lit(","), F.lit(".")), F.lit(_NUMBER_PATTERN)
    )


def parse_number(text: Column | str) -> Column:
    """Parse text as a double. Return null if it is not numeric."""
    return normalize_number_text(text).cast("double")


def parse_integer(text: Column | str, integer_type: str = "bigint") -> Column:
    """Parse text as an integer, truncating toward zero. Return null if it is not numeric or overflows."""
    return parse_number(text).try_cast(integer_type)


def parse_double(text: Column | str) -> Column:
    """Parse a machine-formatted number (no thousands separators or decimal comma) as a double."""
    return F.regexp_substr(text, F.lit(_NUMBER_PATTERN)).cast("double")


def has_value(value: Column | str) -> Column:
    """Check that the value is neither null nor NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null unless `denominator` is positive."""
    return F.when(denominator > 0, numerator / denominator)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null unless `denominator` is positive."""
    return safe_ratio(100.0 * numerator, denominator)


def divide_and_round(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide two decimals and round the exact quotient half-up once. Return null on division by zero.

    This avoids double rounding: Spark's decimal division already rounds, so rounding its result again can give the
    wrong answer near a tie.
    """
    scale_factor = 10**places
    abs_unscaled = F.call_function(
        "div", F.abs(dividend) * (2 * scale_factor) + F.abs(divisor), F.abs(divisor) * 2
    )
    unscaled = F.when((dividend < 0) != (divisor < 0), -abs_unscaled).otherwise(
        abs_unscaled
    )
    return F.when(divisor != 0, unscaled.cast("decimal(20,0)") / scale_factor)
