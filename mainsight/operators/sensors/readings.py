"""Transform extracted readings into reading table rows: validate, deduplicate, grade and route to measure columns.

All feeds are normalised to a common schema with three lineage columns: `sent_at` (when the reading was extracted or
its file was written), `file_name`, and `record_id` (its arrival number, line number or variable).
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.logic import first_match, is_true, map_values
from mainsight.functions.numbers import has_value, nan_to_null
from mainsight.operators.core.lookup import flag_known_keys, lookup
from mainsight.operators.core.ranges import is_large_input, reduce_by_key_range
from mainsight.operators.core.selection import keep_last
from mainsight.operators.core.sieve import sieve
from mainsight.sensor_rules import DEFAULT_RULES, SCADA_SOURCE, FeedRules, SensorRules

READING_KEY = ("point_code", "kind", "channel", "read_at")
MEASURE_COLUMNS = (
    "flow",
    "pressure",
    "upstream_pressure",
    "downstream_pressure",
    "counter",
    "volume",
)
UNKNOWN_POINT_REASON = "point_mesure_introuvable"

# Deduplication keeps the valid row that sorts last by these columns.
EXTRACT_PRECEDENCE = ("sent_at", "record_id")
LOGGER_PRECEDENCE = ("sent_at", "file_name", "record_id")
SCADA_PRECEDENCE = ("record_id", "raw_value")

_NORMAL_MAXIMUM, _ABSOLUTE_LIMIT = 0, 1
_IS_KNOWN, _DAY = "_is_known", "reading_day"


def normalise_extract(sensor_readings: DataFrame) -> DataFrame:
    """Convert rows of the extracted readings table to the common schema."""
    return sensor_readings.withColumnsRenamed(
        {"extracted_at": "sent_at", "reading_id": "record_id"}
    )


def normalise_logger_lines(lines: DataFrame) -> DataFrame:
    """Convert logger file readings to the common schema."""
    renamed = lines.withColumnsRenamed(
        {"modified_at": "sent_at", "file_path": "file_name", "line_no": "record_id"}
    )
    return renamed.withColumn("record_id", F.col("record_id").cast("bigint"))


def normalise_scada_values(values: DataFrame) -> DataFrame:
    """Convert SCADA archive readings to the common schema, using the variable label as the file name."""
    renamed = values.withColumnsRenamed(
        {"variable_id": "record_id", "variable_label": "file_name"}
    )
    return renamed.withColumn("sent_at", F.lit(None).cast("timestamp_ntz"))


def filter_valid_readings(
    extracted: DataFrame, points: DataFrame, rules: SensorRules = DEFAULT_RULES
) -> DataFrame:
    """Return the readings that pass validation, including duplicates."""
    return (
        _flag_known_points(extracted, points)
        .filter(_passes_validation(rules))
        .drop(_IS_KNOWN)
    )


def validate_readings(
    extracted: DataFrame, points: DataFrame, rules: SensorRules = DEFAULT_RULES
) -> DataFrame:
    """Add `reject_reason` to every reading: the first rule it fails, or null if it is valid."""
    return (
        _flag_known_points(extracted, points)
        .withColumns(
            {
                "reject_reason": first_match(_reject_conditions(rules)),
                "raw_value": nan_to_null("raw_value"),
            }
        )
        .drop(_IS_KNOWN)
    )


def rejected(
    extracted: DataFrame, points: DataFrame, rules: SensorRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of `validate_readings` that fail a rule."""
    return validate_readings(extracted, points, rules).filter(
        F.col("reject_reason").isNotNull()
    )


def table_rows(
    extracted: DataFrame,
    points: DataFrame,
    precedence: Sequence[str] = EXTRACT_PRECEDENCE,
    rules: SensorRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one graded row per point, kind, channel and time. A rejected duplicate never replaces a valid row.

    If `is_large_input(extracted)` is true, each task processes a bounded range of rows, ordered by day and key.
    """
    deduplicated = _deduplicate_valid_readings(
        extracted, points, rules, lambda df, key: keep_last(df, key, precedence)
    )
    return _grade_and_route_values(deduplicated, rules)


def grade_valid_readings(
    extracted: DataFrame, rules: SensorRules = DEFAULT_RULES
) -> DataFrame:
    """Convert valid readings to the table schema, keeping duplicates and assuming that every point is known.

    This is a row-wise transformation, so it is suitable for streaming.
    """
    flagged = extracted.withColumns({_IS_KNOWN: F.lit(True), _DAY: reading_day()})
    return _grade_and_route_values(flagged.filter(_passes_validation(rules)), rules)


def table_rows_of_runs(
    extracted: DataFrame, points: DataFrame, rules: SensorRules = DEFAULT_RULES
) -> DataFrame:
    """Compute in one pass the result of loading several nightly runs in sequence.

    Each `sent_at` is one run. A reading takes its value and grade from the last run's highest-precedence row, and its
    source from the first run.
    """
    value_columns = (
        "source_code",
        "unit",
        "raw_value",
        "is_upstream",
        "is_downstream",
        "file_name",
    )
    first_source = F.min_by(
        "source_code", F.struct("sent_at", -F.col("record_id"))
    ).alias("first_source")
    latest = F.max(F.struct(*EXTRACT_PRECEDENCE, *value_columns)).alias("last")
    merged = _deduplicate_valid_readings(
        extracted,
        points,
        rules,
        lambda df, key: df.groupBy(*key).agg(first_source, latest),
    )
    return _grade_and_route_values(
        merged.select("*", "last.*"), rules, stored_source="first_source"
    )


def classify_quarantine_outcomes(
    quarantined: DataFrame, still_quarantined: DataFrame, stored: DataFrame
) -> DataFrame:
    """Classify each quarantined reading as rejected again, loaded, or superseded by a later duplicate."""
    new_reasons = still_quarantined.select(
        "record_id", F.col("reject_reason").alias("new_reason")
    )
    join_key = [*READING_KEY, *EXTRACT_PRECEDENCE]
    candidates, _ = sieve(
        stored.select(*join_key, "quality"), quarantined.select(join_key)
    )
    joined = quarantined.join(new_reasons, "record_id", "left").join(
        candidates, join_key, "left"
    )
    outcomes = [
        (F.col("new_reason").isNotNull(), "rejected"),
        (F.col("quality").isNotNull(), "loaded"),
    ]
    return joined.select(
        F.col("record_id").alias("reading_id"),
        *READING_KEY,
        F.col("reject_reason").alias("old_reason"),
        "new_reason",
        first_match(outcomes, "superseded").alias("outcome"),
        "quality",
    )


def filter_by_points(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Filter readings to a small subset of the points, such as the reservoirs."""
    return lookup(
        readings,
        points.select("point_code"),
        "point_code",
        "left_semi",
        spread_by="read_at",
    )


def filter_active_points(summary: DataFrame, points: DataFrame) -> DataFrame:
    """Filter a summary to active points. Most points are active, so it is cheaper to apply this filter last."""
    return summary.join(
        points.filter("is_active").select("point_code"), "point_code", "left_semi"
    )


def filter_by_kind(readings: DataFrame, kind: str) -> DataFrame:
    """Filter readings to one kind. The kind is part of the key, so the predicate is pushed down to the scan."""
    return readings.filter(F.col("kind") == kind)


def reading_day() -> Column:
    """Return a reading's calendar day, the partition column of the reading table."""
    return F.col("read_at").cast("date").alias("reading_day")


def measure_value() -> Column:
    """Return whichever of the six measure columns is not null."""
    return F.coalesce(*MEASURE_COLUMNS)


def is_suspect() -> Column:
    """Return whether a stored reading is outside the normal range for its kind."""
    return F.col("quality") == "SUSPECT"


def quality_label(suspect_condition: Column) -> Column:
    """Return `SUSPECT` where the condition is true and `GOOD` otherwise."""
    return F.when(suspect_condition, "SUSPECT").otherwise("GOOD")


def has_known_source(rules: SensorRules = DEFAULT_RULES) -> Column:
    """Return whether a reading's source code is one of the warehouse's sources."""
    return F.col("source_code").isNotNull() & F.col("source_code").isin(*rules.sources)


def _get_limit(rules: SensorRules, limit_index: int) -> Column:
    """Return the normal maximum or absolute limit for a reading's feed and kind, or null if none is configured."""

    def get_limit_by_kind(feed: FeedRules) -> Column:
        return map_values(
            F.col("kind"),
            {kind: float(limits[limit_index]) for kind, limits in feed.limits.items()},
        )

    return F.when(
        F.col("source_code") == SCADA_SOURCE, get_limit_by_kind(rules.scada)
    ).otherwise(get_limit_by_kind(rules.logger))


def _deduplicate_valid_readings(
    extracted: DataFrame,
    points: DataFrame,
    rules: SensorRules,
    merge: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Reduce the valid readings to one row per key with `merge(df, key)`, and add the reading day."""
    valid = filter_valid_readings(extracted, points, rules)
    day_key = (_DAY, *READING_KEY)
    if is_large_input(extracted):
        dated = extracted.filter(F.col("read_at").isNotNull()).withColumn(
            _DAY, reading_day()
        )
        return reduce_by_key_range(
            valid.withColumn(_DAY, reading_day()),
            day_key,
            lambda df: merge(df, day_key),
            dated,
        )
    return merge(valid, READING_KEY).withColumn(_DAY, reading_day())


def _flag_known_points(extracted: DataFrame, points: DataFrame) -> DataFrame:
    return flag_known_keys(
        extracted, points, "point_code", _IS_KNOWN, spread_by="read_at"
    )


def _passes_validation(rules: SensorRules) -> Column:
    return reduce(and_, (~is_invalid for is_invalid, _ in _reject_conditions(rules)))


def _reject_conditions(rules: SensorRules) -> list[tuple[Column, Column | str]]:
    """Return (condition, reject reason) pairs in priority order. No condition ever evaluates to null."""
    null_time_reason = F.when(
        F.col("source_code") == SCADA_SOURCE, "datehe_invalide"
    ).otherwise("date_heure_invalide")
    return [
        (~has_value("raw_value"), "valeur_null"),
        (F.col("read_at").isNull(), null_time_reason),
        (~has_known_source(rules), "source_mesure_introuvable"),
        (~F.col(_IS_KNOWN), UNKNOWN_POINT_REASON),
        (
            is_true(F.abs("raw_value") > _get_limit(rules, _ABSOLUTE_LIMIT)),
            "valeur_BAD_seuil_absolu",
        ),
    ]


def _grade_and_route_values(
    valid: DataFrame, rules: SensorRules, stored_source: str = "source_code"
) -> DataFrame:
    """Grade each value against its own source's limits and put it, unconverted, in the column for its kind and side."""
    value, kind = F.col("raw_value"), F.col("kind")
    is_upstream = is_true("is_upstream")
    is_downstream = is_true("is_downstream")
    measure_conditions = {
        "flow": kind == "DEBIT",
        "pressure": (kind == "PRESSION") & ~is_upstream & ~is_downstream,
        "upstream_pressure": (kind == "PRESSION") & is_upstream & ~is_downstream,
        "downstream_pressure": (kind == "PRESSION") & is_downstream & ~is_upstream,
        "counter": kind == "INDEX",
        "volume": kind == "VOLUME",
    }
    normal_max = _get_limit(rules, _NORMAL_MAXIMUM)
    return valid.select(
        *READING_KEY,
        F.col(stored_source).alias("source_code"),
        "unit",
        quality_label(
            normal_max.isNotNull() & ((value < 0) | (value > normal_max))
        ).alias("quality"),
        *(
            F.when(measure_conditions[measure], value).alias(measure)
            for measure in MEASURE_COLUMNS
        ),
        "raw_value",
        "file_name",
        "sent_at",
        "record_id",
        _DAY,
    )
