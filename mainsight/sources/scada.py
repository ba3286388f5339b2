"""Classify SCADA variables and convert their archived values into station readings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.dates import timestamp_ntz_literal
from mainsight.functions.keys import channel_code, scada_point_code
from mainsight.functions.logic import first_match
from mainsight.functions.text import contains_any, trim_whitespace
from mainsight.operators.core.lookup import lookup
from mainsight.sensor_rules import DEFAULT_RULES, SCADA_SOURCE, FeedRules, SensorRules


def build_variable_catalog(
    variables: DataFrame, rules: SensorRules = DEFAULT_RULES
) -> DataFrame:
    """Return each variable's kind, channel, display class, nature, granularity and upstream/downstream flags."""
    return _classify_variables(variables, rules.scada).select(
        "variable_id",
        "kind",
        "channel",
        "display_class",
        "nature",
        "granularity",
        "is_upstream",
        "is_downstream",
    )


def extract_archive_readings(
    archive: DataFrame,
    variables: DataFrame,
    since: datetime,
    rules: SensorRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the archived values at or after `since`, with one row for each station of their variable.

    Variables are classified before the join, so classification runs once per variable rather than once per value.
    """
    channels = (
        _classify_variables(variables, rules.scada)
        .withColumn("station", F.explode("stations"))
        .select(
            "variable_id",
            scada_point_code(F.col("station.station_id")).alias("point_code"),
            "kind",
            "channel",
            "unit",
            "variable_label",
            "is_upstream",
            "is_downstream",
        )
    )
    recent_values = archive.filter(F.col("read_at") >= timestamp_ntz_literal(since))
    readings = lookup(
        recent_values, channels, "variable_id", "inner", spread_by="read_at"
    )
    return readings.withColumn("source_code", F.lit(SCADA_SOURCE))


def _classify_variables(variables: DataFrame, rules: FeedRules) -> DataFrame:
    normalized = variables.withColumns(
        {
            "_label": F.lower(F.coalesce("variable_label", F.lit(""))),
            "_unit": F.lower(F.coalesce(trim_whitespace("unit"), F.lit(""))),
        }
    )
    label, unit = F.col("_label"), F.col("_unit")
    # Variables of the same station and kind share a channel if their ids match modulo 100; the higher id wins on load.
    channel_no = F.format_string("%02d", F.pmod("variable_id", F.lit(100)))
    return normalized.withColumns(
        {
            "kind": _infer_kind(label, unit, rules),
            **_infer_display_class_and_nature(label, unit),
            "granularity": F.when(label.contains("jour"), "JOURNALIER").otherwise(
                "INSTANTANE"
            ),
            "is_upstream": contains_any(label, rules.upstream_words),
            "is_downstream": contains_any(label, rules.downstream_words),
        }
    ).withColumn("channel", channel_code("kind", channel_no))


def _infer_kind(label: Column, unit: Column, rules: FeedRules) -> Column:
    """Return VOLUME for a daily volume, otherwise the first kind that matches by label keyword or by unit."""
    kind_cases = [
        (
            contains_any(label, keywords)
            | unit.isin(list(rules.kind_units.get(kind, ()))),
            kind,
        )
        for kind, keywords in rules.kind_words.items()
    ]
    return first_match(
        [(label.contains("vol") & label.contains("journ"), "VOLUME"), *kind_cases],
        "AUTRE",
    )


def _infer_display_class_and_nature(label: Column, unit: Column) -> dict[str, Column]:
    """Derive both columns from the same five conditions (stricter than those for `kind`), with different precedence."""
    has_flow_keyword = contains_any(label, ("debit", "débit"))
    is_pressure = label.contains("pression") | (unit == "bar")
    is_daily_volume = label.contains("volume") & label.contains("journalier")
    is_minimum_flow = has_flow_keyword & label.contains("min")
    is_flow = has_flow_keyword | (unit == "m3/h")
    is_counter = contains_any(label, ("comptage", "index"))
    display_class_cases = [
        (is_pressure, "PRESSION"),
        (is_daily_volume, "VOLUME_JOURNALIER"),
        (is_minimum_flow, "DEBIT_MIN_JOURNALIER"),
        (is_flow, "DEBIT"),
        (is_counter, "INDEX"),
    ]
    nature_cases = [
        (is_daily_volume, "VOLUME_JOURNALIER_CALCULE"),
        (is_minimum_flow, "DEBIT_MIN_JOURNALIER_CALCULE"),
        (is_counter, "INDEX_CUMULATIF"),
        (is_flow, "DEBIT_INSTANTANE"),
        (is_pressure, "PRESSION_INSTANTANEE"),
    ]
    return {
        "display_class": first_match(display_class_cases, "AUTRE"),
        "nature": first_match(nature_cases, "AUTRE"),
    }
