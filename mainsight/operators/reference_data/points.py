"""Flatten measuring points, channel labels and groups into tables and apply spreadsheet updates to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.keys import logger_point_code, scada_point_code
from mainsight.functions.numbers import parse_number, parse_integer
from mainsight.functions.text import contains_any, trim_to_null, trim_whitespace
from mainsight.operators.core.frames import explode_structs
from mainsight.operators.core.lookup import lookup
from mainsight.operators.core.merge import CHANGE_TYPE, merge_rows
from mainsight.operators.core.selection import keep_first
from mainsight.operators.core.sequences import with_global_row_number
from mainsight.sensor_rules import DEFAULT_RULES, SCADA_SOURCE
from mainsight.sources.sheets import (
    RECORD_ORDER,
    filter_cells_by_feed,
    pivot_cells_to_records,
)

# Headers of the logger, station and label lists.
LOGGER_FLAG_HEADERS = {
    "is_pressure": "Est points de pression",
    "is_flow": "Est Debit",
    "is_reservoir": "Est Reservoir",
    "is_regulator": "Est Modulateur",
}
LOGGER_HEADERS = {
    "logger_id": "Id PMAC",
    "point_name": "Point de mesure",
    "point_group": "Groupes Pts Mesure",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "sector_name": "Secteur",
    **LOGGER_FLAG_HEADERS,
}
STATION_HEADERS = {
    "station_id": "Station_ID",
    "point_name": "Nom_Station",
    "point_group": "Groupe_Mesure",
}
LABEL_HEADERS = {"channel_key": "KeyCanal", "display_label": "CanalLabel"}

# Substrings that identify a reservoir station by name. The trailing space in "res " is intentional.
RESERVOIR_KEYWORDS = ("reserv", "res ", "depart", "sortie")

LABEL_KEY = ("point_code", "channel")
MEMBER_KEY = ("group_name", "point_code")


def flat_points(measure_points: DataFrame) -> DataFrame:
    """Return the points without their array columns, with the spreadsheet-only flags initialised to null."""
    return measure_points.drop("memberships", "channel_labels").withColumns(
        {
            **{name: F.col(name).cast("double") for name in ("latitude", "longitude")},
            **{
                name: F.lit(None).cast("boolean")
                for name in ("is_upstream", "is_downstream", "is_aggregate")
            },
        }
    )


def flat_labels(measure_points: DataFrame) -> DataFrame:
    """Return one row per point and channel, keeping the first label."""
    labels = keep_first(
        explode_structs(measure_points, "channel_labels", "position", "point_code"),
        LABEL_KEY,
        ["position"],
    )
    return _select_label_columns(labels)


def flat_members(measure_points: DataFrame) -> DataFrame:
    """Return one row per group and point, keeping the first coefficient."""
    members = explode_structs(measure_points, "memberships", "position", "point_code")
    return keep_first(members, MEMBER_KEY, ["position"]).select(
        *MEMBER_KEY, "coefficient"
    )


def flat_groups(measure_points: DataFrame) -> DataFrame:
    """Return one row per group that has at least one member."""
    groups = measure_points.select(F.inline("memberships")).groupBy("group_name")
    return groups.agg(
        F.bool_or("is_active").alias("is_active"),
        F.lit(None).cast("bigint").alias("display_order"),
    )


def nest_measure_points(
    points: DataFrame, labels: DataFrame, groups: DataFrame, members: DataFrame
) -> DataFrame:
    """Combine the flat tables into the nested `measure_points` schema expected by the loads and reports."""
    members_with_status = lookup(
        members,
        groups.select("group_name", "is_active"),
        "group_name",
        spread_by="point_code",
    )
    memberships = F.sort_array(
        F.collect_list(F.struct("group_name", "coefficient", "is_active"))
    )
    channel_labels = F.sort_array(F.collect_list(F.struct("channel", "display_label")))
    return points.join(
        members_with_status.groupBy("point_code").agg(memberships.alias("memberships")),
        "point_code",
        "left",
    ).join(
        labels.groupBy("point_code").agg(channel_labels.alias("channel_labels")),
        "point_code",
        "left",
    )


def parse_logger_records(cells: DataFrame) -> DataFrame:
    """Parse the logger list, dropping records without a valid id."""
    point_name = F.col("point_name")
    records = pivot_cells_to_records(
        filter_cells_by_feed(cells, "points"),
        LOGGER_HEADERS,
        flags=list(LOGGER_FLAG_HEADERS),
    ).select(
        *RECORD_ORDER,
        logger_point_code(parse_integer("logger_id")).alias("point_code"),
        trim_to_null(point_name).alias("point_name"),
        F.lit(DEFAULT_RULES.logger_roots["live"]).alias("source_code"),
        _normalise_group_name(),
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
        "sector_name",
        *LOGGER_FLAG_HEADERS,
        contains_any(point_name, ("amont", "Amont", "AMONT")).alias("is_upstream"),
        contains_any(point_name, ("aval", "Aval", "AVAL")).alias("is_downstream"),
        F.lit(True).alias("is_active"),
    )
    return records.filter(F.col("point_code").isNotNull())


def parse_station_records(cells: DataFrame) -> DataFrame:
    """Parse the SCADA station list, dropping records without a valid id.

    Field station names start with a number; all other stations are flagged as aggregates.
    """
    normalised_name = F.lower(trim_whitespace("point_name"))
    records = pivot_cells_to_records(
        filter_cells_by_feed(cells, "stations"), STATION_HEADERS
    ).select(
        *RECORD_ORDER,
        scada_point_code(parse_integer("station_id")).alias("point_code"),
        trim_to_null("point_name").alias("point_name"),
        F.lit(SCADA_SOURCE).alias("source_code"),
        _normalise_group_name(),
        contains_any(normalised_name, RESERVOIR_KEYWORDS).alias("is_reservoir"),
        normalised_name.contains("amont").alias("is_upstream"),
        normalised_name.contains("aval").alias("is_downstream"),
        (~normalised_name.rlike(r"(?U)^[0-9]+\s")).alias("is_aggregate"),
        *(
            F.lit(False).alias(flag)
            for flag in ("is_pressure", "is_flow", "is_regulator")
        ),
        F.lit(True).alias("is_active"),
    )
    return records.filter(F.col("point_code").isNotNull())


def parse_label_records(cells: DataFrame) -> DataFrame:
    """Parse the label list, keeping records that have both a `point|channel` key and a label."""
    key_parts = F.split("channel_key", r"\|", 2)
    records = pivot_cells_to_records(
        filter_cells_by_feed(cells, "labels"), LABEL_HEADERS
    ).select(
        *RECORD_ORDER,
        trim_whitespace(F.get(key_parts, 0)).alias("point_code"),
        trim_whitespace(F.get(key_parts, 1)).alias("channel"),
        trim_to_null("display_label").alias("display_label"),
    )
    return records.filter(
        F.col("channel").isNotNull() & F.col("display_label").isNotNull()
    )


def deduplicate_point_records(records: DataFrame) -> DataFrame:
    """Keep the first record with a non-null name for each point."""
    return keep_first(
        records.filter(F.col("point_name").isNotNull()), ["point_code"], RECORD_ORDER
    )


def merge_loggers(points: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the logger records into the points, preserving `source_code` and `is_active` for existing points."""
    return merge_rows(
        points,
        deduplicate_point_records(records),
        ["point_code"],
        insert_only=["source_code", "is_active"],
    )


def merge_stations(points: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the station records into the points.

    Existing points keep `source_code`, `is_active` and the flags that the station list does not provide.
    """
    insert_only_cols = [
        "source_code",
        "is_active",
        "is_pressure",
        "is_flow",
        "is_regulator",
    ]
    return merge_rows(
        points,
        deduplicate_point_records(records),
        ["point_code"],
        insert_only=insert_only_cols,
    )


def merge_labels(labels: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the labels from the label list, using the first record per point and channel."""
    return merge_rows(
        labels,
        _select_label_columns(keep_first(records, LABEL_KEY, RECORD_ORDER)),
        LABEL_KEY,
    )


def extract_group_members(stations: DataFrame) -> DataFrame:
    """Extract the distinct group memberships from the station records."""
    memberships = stations.select(
        F.col("point_group").alias("group_name"), "point_code"
    )
    return memberships.filter(F.col("group_name").isNotNull()).distinct()


def merge_groups(groups: DataFrame, incoming_members: DataFrame) -> DataFrame:
    """Upsert the groups from the station list. Listed groups get a `display_order` by name; the rest get null."""
    numbered_groups = with_global_row_number(
        incoming_members.select("group_name").distinct(),
        "display_order",
        order=["group_name"],
    )
    existing_groups = groups.withColumn("display_order", F.lit(None).cast("bigint"))
    updates = numbered_groups.withColumn("is_active", F.lit(True))
    return merge_rows(
        existing_groups, updates, ["group_name"], insert_only=["is_active"]
    ).drop(CHANGE_TYPE)


def merge_members(
    members: DataFrame, incoming_members: DataFrame, points: DataFrame
) -> DataFrame:
    """Upsert the memberships from the station list with a coefficient of 1, skipping unknown points."""
    updates = incoming_members.join(points, "point_code", "left_semi").withColumn(
        "coefficient", F.lit(1).cast("decimal(6,3)")
    )
    return merge_rows(members, updates, MEMBER_KEY).drop(CHANGE_TYPE)


def _normalise_group_name() -> Column:
    return F.nullif(trim_to_null("point_group"), F.lit("nan")).alias("point_group")


def _select_label_columns(labels: DataFrame) -> DataFrame:
    channel_parts = F.split("channel", "_", 2)
    return labels.select(
        *LABEL_KEY,
        F.get(channel_parts, 0).alias("kind"),
        F.get(channel_parts, 1).alias("channel_no"),
        "display_label",
    )
