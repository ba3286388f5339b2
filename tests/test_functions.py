"""Unit tests for column functions, using hand-computed expected values. Malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from mainsight.functions import dates, encoding, keys, numbers, text

NO_BREAK = "\N{NO-BREAK SPACE}"
NARROW = "\N{NARROW NO-BREAK SPACE}"


def assert_maps(spark, function, expected: dict) -> None:
    """Assert that `function` maps each key of `expected` to its value. Tuple keys are unpacked as arguments."""
    rows = [key if isinstance(key, tuple) else (key,) for key in expected]
    structs = (
        F.struct(*(F.lit(value).alias(f"c{index}") for index, value in enumerate(row)))
        for row in rows
    )
    df = spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))
    results = df.select(function(*map(F.col, df.columns))).toArrow()[0].to_pylist()
    assert dict(zip(expected, results, strict=True)) == expected


def test_parse_number_accepts_french_and_english_formats(spark):
    valid = {
        "1 234,5": 1234.5,
        f"\t3{NARROW}707,0{NO_BREAK}": 3707.0,
        "-.5": -0.5,
        "+2.": 2.0,
        "1E-2": 0.01,
    }
    invalid = [
        "",
        "-",
        ".",
        "nan",
        "inf",
        "12d",
        "#DIV/0!",
        "1,234.5",
        "1\t2",
        "٣",
        "0x1F",
        None,
    ]
    assert_maps(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_parse_integer_truncates_toward_zero_and_returns_null_on_overflow(spark):
    expected = {"2,9": 2, "-2.9": -2, "3e9": None, "1e999": None}
    assert_maps(spark, lambda value: numbers.parse_integer(value, "int"), expected)


def test_divide_and_round_avoids_double_rounding(spark):
    pairs = [
        ("1", "3"),
        ("2", "3"),
        ("1", "32"),
        ("-1", "32"),
        ("0.0312499999", "1"),
        ("5", "-0.3"),
        ("0", "7"),
    ]
    expected = {
        (a, b): (Decimal(a) / Decimal(b)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for a, b in pairs
    }

    def divide(dividend, divisor):
        return numbers.divide_and_round(
            dividend.cast("decimal(29,20)"), divisor.cast("decimal(34,20)"), 4
        )

    assert_maps(spark, divide, expected | {("1", "0"): None})


def test_parse_logger_time_is_strict(spark):
    valid = {
        "24/12/2025": datetime(2025, 12, 24),
        "05/01/2026  00:10": datetime(2026, 1, 5, 0, 10),
        "29/03/2026 02:30:59": datetime(2026, 3, 29, 2, 30, 59),
    }
    invalid = [
        "31/02/2025 08:00",
        "1/2/2025",
        "05/01/2026 24:00",
        "05/01/2026 8:00",
        "05/01/202608:00",
        "01/01/0000",
    ]
    assert_maps(spark, dates.parse_logger_time, valid | dict.fromkeys(invalid))


def test_parse_billing_date_prefers_month_first(spark):
    valid = {
        "2025-03-04 00:00": date(2025, 3, 4),
        "03/04/2025": date(2025, 3, 4),
        "13/04/2025": date(2025, 4, 13),
    }
    invalid = ["2025-02-30", "2025-3-4", "2025-03-04T00:00", "31/04/2025", "NaT", None]
    assert_maps(spark, dates.parse_billing_date, valid | dict.fromkeys(invalid))


def test_parse_month_label(spark):
    july_labels = [
        "2021-07-15 00:00:00",
        " MOIS 07/2021",
        "juil.-21",
        "Jul 2021",
        "JUIL. - 21",
    ]
    invalid = [
        "janvier-22",
        "Mois 13/2021",
        "2021-00-01",
        "juil-021",
        "juil21",
        "Cumul",
        "",
        None,
    ]
    expected = (
        dict.fromkeys(july_labels, date(2021, 7, 1))
        | {"AOÛT 2024": date(2024, 8, 1)}
        | dict.fromkeys(invalid)
    )
    assert_maps(spark, dates.parse_month_label, expected)


def test_parse_month_header_accepts_english_labels_and_date_cells(spark):
    january_headers = [
        ("Jan-25", "text"),
        (" JAN_25", "text"),
        ("jan 25", "text"),
        ("2025-01-20 00:00:00", "date"),
    ]
    invalid = [
        ("janv-25", "text"),
        ("Jan-2025", "text"),
        ("2025-01-20 00:00:00", "text"),
        ("Récap 2025", "text"),
    ]
    assert_maps(
        spark,
        dates.parse_month_header,
        dict.fromkeys(january_headers, date(2025, 1, 1)) | dict.fromkeys(invalid),
    )


def test_format_compact_timestamp_preserves_hour_in_dst_gap(spark):
    expected = {"2026-03-29 02:00:00.75": "20260329_020000"}
    assert_maps(
        spark,
        lambda timestamp: dates.format_compact_timestamp(
            timestamp.cast("timestamp_ntz")
        ),
        expected,
    )


def test_folded_normalizes_case_whitespace_and_composed_or_decomposed_accents(spark):
    variants = [
        "Dégât côtier",
        f" DÉGÂT {NO_BREAK}CÔTIER\n",
        "de\N{COMBINING ACUTE ACCENT}gat cotier",
    ]
    assert_maps(
        spark,
        text.folded,
        dict.fromkeys(variants, "degat cotier") | {"Cœur": "cœur", None: None},
    )


def test_area_code_strips_zeros_only_if_both_parts_are_numeric(spark):
    expected = {
        ("010", "100.0"): "10_100",
        ("0", "000"): "0_0",
        ("010", "B2"): "010_B2",
        ("10", None): None,
    }
    assert_maps(spark, keys.area_code, expected)


def test_zero_pad_never_truncates(spark):
    assert_maps(
        spark,
        lambda value: keys.zero_pad(value, 4),
        {"7": "0007", "12345": "12345", "7a": "7a", "": ""},
    )


def test_custom_type_code_is_stable_across_spelling_variants(spark):
    variants = dict.fromkeys(
        ["Fuite compteur cassé", "FUITE  compteur casse!"], "CUSTOM_9FEACA4A"
    )
    assert_maps(spark, keys.custom_type_code, variants | {"???": None})


def test_decodes_content_with_first_valid_encoding(spark):
    def detect_and_decode(content):
        detected_encoding = encoding.detect_encoding(content)
        return F.array(
            detected_encoding, encoding.decode_text(content, detected_encoding)
        )

    expected = {
        "Cœur\r\né\r".encode("utf-8-sig"): ["utf-8", "Cœur\né\n"],
        "Cœur €".encode("cp1252"): ["cp1252", "Cœur €"],
        b"\x9c\x81\xe9": ["latin-1", "\x9c\x81é"],
        b"": ["utf-8", ""],
    }
    assert_maps(spark, detect_and_decode, expected)
