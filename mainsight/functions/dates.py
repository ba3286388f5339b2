"""Date, time and month label helpers. Timestamps are local `timestamp_ntz`, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from mainsight.functions.text import trim_whitespace

ENGLISH_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# The French month abbreviations found in the balance workbooks.
FRENCH_MONTHS = {
    "janv": 1,
    "févr": 2,
    "fév": 2,
    "fev": 2,
    "mars": 3,
    "avr": 4,
    "avril": 4,
    "mai": 5,
    "juin": 6,
    "juil": 7,
    "août": 8,
    "aou": 8,
    "sept": 9,
    "déc": 12,
}

_MONTH_NUMBERS = {
    name: number for number, name in enumerate(ENGLISH_MONTHS, start=1)
} | FRENCH_MONTHS
_YEAR = r"(?!0000)[0-9]{4}"
_SLASHED_DATE = rf"^[0-9]{{2}}/[0-9]{{2}}/{_YEAR}"
_ISO_DATE = rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as `yyyyMMdd_HHmmss`. Unlike `date_format`, this does not shift times in a DST gap."""
    return F.translate(timestamp.cast("string").substr(1, 19), " -:", "_")


def parse_iso_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, ignoring anything after a space. Return null if invalid."""
    return F.when(
        text.rlike(rf"{_ISO_DATE}(?: |\z)"), text.substr(1, 10).try_cast("date")
    )


def parse_logger_time(text: Column) -> Column:
    """Parse `dd/MM/yyyy` with an optional `HH:mm` or `HH:mm:ss` time. Return null if invalid."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    iso_timestamp = F.concat_ws(
        " ", iso_date, trim_whitespace(F.substr(text, F.lit(11)))
    )
    return F.when(
        text.rlike(rf"(?U){_SLASHED_DATE}(?:\s+{_TIME_OF_DAY})?\z"),
        iso_timestamp.try_cast("timestamp_ntz"),
    )


def parse_billing_date(text: Column) -> Column:
    """Parse a date with `parse_iso_date`, falling back to `MM/dd/yyyy`, then `dd/MM/yyyy`. Return null if invalid."""
    first = text.substr(1, 2)
    second = text.substr(4, 2)
    year = text.substr(7, 4)
    fallback_date = F.coalesce(
        _try_make_date(year, first, second), _try_make_date(year, second, first)
    )
    return F.coalesce(
        parse_iso_date(text), F.when(text.rlike(rf"{_SLASHED_DATE}\z"), fallback_date)
    )


def parse_month_label(text: Column | str) -> Column:
    """Parse `2021-07-15 …`, `Mois 07/2021`, `juil.-21` or `Jul 2021` to the month's first day; null if invalid."""
    label = F.lower(trim_whitespace(text))
    month_year_pattern = r"^(\p{L}+)[- ]+" + rf"({_YEAR}|[0-9]{{2}})\z"
    return (
        F.when(
            label.rlike(_ISO_DATE),
            _try_make_month(label.substr(1, 4), label.substr(6, 2)),
        )
        .when(
            label.rlike(rf"^mois [0-9]{{2}}/{_YEAR}\z"),
            _try_make_month(label.substr(9, 4), label.substr(6, 2)),
        )
        .otherwise(_parse_month_label(F.replace(label, F.lit(".")), month_year_pattern))
    )


def parse_month_header(text: Column, cell_type: Column) -> Column:
    """Parse the month from an indicator sheet header: a date cell, or text like `Jan-25`, `jan_25` or `JAN 25`."""
    month_year_pattern = rf"^({'|'.join(ENGLISH_MONTHS)})[-_ ]([0-9]{{2}})\z"
    return F.when(
        cell_type == "date", month_start(text.substr(1, 10).try_cast("date"))
    ).otherwise(_parse_month_label(F.lower(trim_whitespace(text)), month_year_pattern))


def _parse_month_label(label: Column, pattern: str) -> Column:
    """Parse a label using a `pattern` that captures the month name and year. A two-digit year like `25` is 2025."""
    month_numbers = F.str_to_map(
        F.lit(",".join(f"{name}:{number}" for name, number in _MONTH_NUMBERS.items()))
    )
    year = F.lpad(F.regexp_extract(label, pattern, 2), 4, "20")
    return _try_make_month(
        year, F.try_element_at(month_numbers, F.regexp_extract(label, pattern, 1))
    )


def _try_make_month(year: Column, month: Column) -> Column:
    return _try_make_date(year, month, F.lit("01"))


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    dash = F.lit("-")
    return F.concat(year, dash, month, dash, day).try_cast("date")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact wall-clock seconds between two local timestamps, regardless of the session time zone."""
    start, end = (
        F.col(timestamp) if isinstance(timestamp, str) else timestamp
        for timestamp in (start, end)
    )
    return (end - start).cast("decimal(20,6)")


def is_in_year(column_name: str, year: int | None) -> Column:
    """Check that a date or timestamp is in `year`, using a range to allow predicate pushdown. `None` matches all."""
    if year is None:
        return F.lit(True)
    return (F.col(column_name) >= date(year, 1, 1)) & (
        F.col(column_name) < date(year + 1, 1, 1)
    )
