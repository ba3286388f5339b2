"""Repair the timestamps of readings logged by a clock that was reset.

A reset clock keeps the time of day, but its date jumps back and counts on from there. All faulty rows of a series in
one extraction are therefore off by the same number of days. They were measured shortly before that extraction and
belong in a gap in the series, away from its valid readings.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.dates import timestamp_ntz_literal, seconds_between
from mainsight.functions.numbers import nan_to_null
from mainsight.operators.core.frames import union_all
from mainsight.operators.core.lookup import lookup
from mainsight.operators.core.nearest import with_nearest
from mainsight.operators.core.sequences import with_previous_value
from mainsight.operators.sensors.readings import reading_day
from mainsight.session import materialize_as_table

CLOCK_FAULT_CUTOFF = datetime(2020, 1, 1)
MAX_DELAY_DAYS = 31

_SERIES_KEY = ["point_code", "kind", "channel"]
_EXTRACTION_KEY = [*_SERIES_KEY, "extracted_at"]
_ONE_DAY = timedelta(days=1)


def repair_timestamps(
    extracted: DataFrame,
    faulty_before: datetime = CLOCK_FAULT_CUTOFF,
    max_delay_days: int = MAX_DELAY_DAYS,
) -> DataFrame:
    """Return the rows read before `faulty_before`, adding `spacing_seconds`, `shift_days` and `repaired_at`.

    The shift is the largest one that puts an extraction's last faulty row less than `max_delay_days` before the
    extraction, with no row on a valid timestamp or within half a sampling interval of one. It is null if no shift
    qualifies. Only series that contain a faulty row are shuffled.
    """
    is_faulty = F.col("read_at") < timestamp_ntz_literal(faulty_before)
    faulty = materialize_as_table(
        extracted.filter(is_faulty).withColumn("raw_value", nan_to_null("raw_value"))
    )
    extractions = materialize_as_table(
        faulty.groupBy(_EXTRACTION_KEY).agg(F.max("read_at").alias("last_at"))
    )
    valid = extracted.filter(~is_faulty).select(*_SERIES_KEY, "read_at")
    valid = lookup(
        valid,
        extractions.select(_SERIES_KEY),
        _SERIES_KEY,
        "left_semi",
        spread_by="read_at",
    )
    valid = materialize_as_table(valid.distinct())
    intervals = materialize_as_table(infer_sampling_interval(valid))

    candidates = _generate_candidate_shifts(faulty, extractions, max_delay_days)
    is_valid = F.when(F.col("shift_days").isNull(), True)
    matched = with_nearest(
        union_all([candidates, valid]),
        {"sound": is_valid},
        group=_SERIES_KEY,
        time="read_at",
    )
    min_distances = (
        matched.filter(F.col("shift_days").isNotNull())
        .groupBy(*_EXTRACTION_KEY, "shift_days")
        .agg(F.min(F.abs(seconds_between("sound.at", "read_at"))).alias("clearance"))
    )
    distance = F.col("clearance")
    is_feasible = distance.isNull() | (distance > 0) & (
        2 * distance >= F.coalesce("spacing_seconds", F.lit(0))
    )
    feasible = lookup(
        min_distances, intervals, _SERIES_KEY, spread_by="extracted_at"
    ).filter(is_feasible)
    shifts = materialize_as_table(
        feasible.groupBy(_EXTRACTION_KEY).agg(F.max("shift_days").alias("shift_days"))
    )

    enriched = lookup(faulty, intervals, _SERIES_KEY, spread_by="read_at")
    return lookup(enriched, shifts, _EXTRACTION_KEY, spread_by="read_at").withColumn(
        "repaired_at", _shift_timestamp("read_at")
    )


def propagate_first_repair(repairs: DataFrame) -> DataFrame:
    """Apply the earliest extraction's repair to all rows with the same series, logged time and value.

    These rows are duplicates of one reading. Using each extraction's own shift would spread them over different days.
    """
    keyed = repairs.withColumn(
        "_reading", F.struct(*_SERIES_KEY, "read_at", "raw_value")
    )
    repair_columns = ("shift_days", "repaired_at")
    earliest = keyed.groupBy("_reading").agg(
        *(F.min_by(name, "extracted_at").alias(name) for name in repair_columns)
    )
    joined = lookup(
        keyed.drop(*repair_columns),
        materialize_as_table(earliest),
        "_reading",
        spread_by="reading_id",
    )
    return joined.select(repairs.columns)


def infer_sampling_interval(timestamps: DataFrame) -> DataFrame:
    """Return each series' most frequent gap between consecutive distinct timestamps, taking the smallest on a tie."""
    lagged = with_previous_value(
        timestamps,
        "previous",
        F.col("read_at"),
        group=_SERIES_KEY,
        order="read_at",
        block=reading_day(),
    )
    gap = seconds_between("previous", "read_at").cast("double").alias("gap")
    gap_counts = (
        lagged.filter(F.col("previous").isNotNull()).groupBy(*_SERIES_KEY, gap).count()
    )
    return gap_counts.groupBy(_SERIES_KEY).agg(
        F.min_by("gap", F.struct(-F.col("count"), "gap")).alias("spacing_seconds")
    )


def _generate_candidate_shifts(
    faulty: DataFrame, extractions: DataFrame, max_delay_days: int
) -> DataFrame:
    """Explode each distinct faulty timestamp into one shifted row per shift that its extraction allows."""
    max_shift = F.floor(
        seconds_between("last_at", "extracted_at") / int(_ONE_DAY.total_seconds())
    ).cast("int")
    timestamps = faulty.select(*_EXTRACTION_KEY, "read_at").distinct()
    return (
        lookup(timestamps, extractions, _EXTRACTION_KEY, "inner", spread_by="read_at")
        .withColumn(
            "shift_days",
            F.explode(
                F.transform(
                    F.array_repeat(max_shift, max_delay_days), lambda x, i: x - i
                )
            ),
        )
        .select(
            *_EXTRACTION_KEY, "shift_days", _shift_timestamp("read_at").alias("read_at")
        )
    )


def _shift_timestamp(timestamp_column: str) -> Column:
    return F.col(timestamp_column) + F.col("shift_days") * F.lit(_ONE_DAY)
