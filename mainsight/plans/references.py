"""Referential integrity checks for rows that reference a missing or inactive point, zone, area, centre or province.

Parquet does not enforce foreign keys. The loads validate codes on ingestion, but a member may be removed from a
reference list years later, and the reports then silently drop its rows. Foreign key values are therefore counted once
per partition, when it is new. Each check compares all the stored counts with the current reference lists, so a change
to a list never requires rescanning the fact tables.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.functions.dates import parse_iso_date
from mainsight.functions.logic import first_match, is_true
from mainsight.operators import lists
from mainsight.operators.core.frames import create_single_row_df, union_all
from mainsight.plans.checks import SOURCE_PARTITION, summarise_partitions_incrementally
from mainsight.sources.inputs import Inputs
from mainsight.storage.tables import Table
from mainsight.storage.warehouse import Warehouse

UNLISTED, INACTIVE = "unlisted", "inactive"

# The columns of each table that refer to a reference list.
FOREIGN_KEYS = {
    "readings": ("point_code",),
    "customers": ("area_code",),
    "consumption": ("zone_code", "area_code"),
    "anomalies": ("zone_code",),
    "balance": ("zone_code",),
    "indicators": ("province_code", "centre_code"),
    "complaints": ("province_code", "centre_code"),
}

_MEMBER_KEY = ["column_name", "code"]


def find_dangling_references(
    warehouse: Warehouse,
    inputs: Inputs,
    tables: Collection[str] = tuple(FOREIGN_KEYS),
    from_scratch: bool = False,
) -> DataFrame:
    """Return one row per table, `column_name` and invalid `code`, with `problem`, `row_count`, `first_day` and `last_day`.

    `problem` is "unlisted" if the code is missing from its reference list, or "inactive" if it is not flagged as active.
    The days come from the table's partitions and are null for unpartitioned tables. Null codes are ignored, and tables
    that do not exist yet are treated as empty.
    """
    summarisers = {name: partial(_tally, columns=FOREIGN_KEYS[name]) for name in tables}
    day = parse_iso_date(F.substring_index(SOURCE_PARTITION, "_", -1))
    totals = (
        summarise_partitions_incrementally(
            warehouse, "piece_references", summarisers, from_scratch
        )
        .filter(F.col("code").isNotNull())
        .groupBy("table_name", *_MEMBER_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    problem = first_match(
        [(F.col("is_active").isNull(), UNLISTED), (~F.col("is_active"), INACTIVE)]
    )
    validated = totals.join(
        _get_reference_members(inputs), _MEMBER_KEY, "left"
    ).withColumn("problem", problem)
    return validated.filter(F.col("problem").isNotNull()).select(
        "table_name", *_MEMBER_KEY, "problem", "row_count", "first_day", "last_day"
    )


def _tally(
    table: Table, subfolders: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count rows per subfolder, column and code. Nulls are counted too, so every partition is recorded as processed."""
    if not subfolders:
        return create_single_row_df(
            table.spark,
            subfolder="",
            column_name="",
            code="",
            row_count=F.lit(0).cast("long"),
        ).limit(0)
    key_structs = F.array(
        *(
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("code"))
            for name in columns
        )
    )
    codes = table.read(subfolders).select(
        table.subfolder().alias("subfolder"), F.inline(key_structs)
    )
    return codes.groupBy("subfolder", *_MEMBER_KEY).agg(F.count("*").alias("row_count"))


def _get_reference_members(inputs: Inputs) -> DataFrame:
    """Return the members of all reference lists, plus the sentinel codes for an unknown zone and a province total."""
    units = inputs.service_units
    always_active = F.lit(True)
    reference_lists = [
        ("point_code", inputs.measure_points, is_true("is_active")),
        ("zone_code", lists.zones(units), is_true("is_active")),
        (
            "zone_code",
            create_single_row_df(inputs.spark, zone_code=lists.UNKNOWN_ZONE),
            always_active,
        ),
        ("area_code", lists.areas(units), is_true("is_active")),
        ("centre_code", lists.get_centres(units), always_active),
        (
            "centre_code",
            create_single_row_df(inputs.spark, centre_code=lists.PROVINCE_TOTAL),
            always_active,
        ),
        ("province_code", lists.get_provinces(inputs.code_lists), always_active),
    ]
    members = union_all(
        df.select(
            F.lit(name).alias("column_name"),
            F.col(name).alias("code"),
            is_active.alias("is_active"),
        )
        for name, df, is_active in reference_lists
    )
    return members.groupBy(*_MEMBER_KEY).agg(F.bool_or("is_active").alias("is_active"))
