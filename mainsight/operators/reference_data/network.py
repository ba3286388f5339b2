"""Flatten billing areas, pressure zones and sectors into tables and apply spreadsheet updates to them."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.functions.numbers import (
    normalize_number_text,
    parse_number,
    divide_and_round,
)
from mainsight.functions.text import folded, is_blank, trim_to_null
from mainsight.operators import lists
from mainsight.operators.core.components import connected_components
from mainsight.operators.core.frames import (
    create_single_row_df,
    union_all,
    explode_structs,
)
from mainsight.operators.core.lookup import lookup
from mainsight.operators.core.merge import CHANGE_TYPE, insert_missing, merge_rows
from mainsight.operators.core.selection import keep_first, keep_last
from mainsight.operators.core.sequences import assign_surrogate_keys
from mainsight.session import materialize
from mainsight.sources.sheets import (
    RECORD_ORDER,
    filter_cells_by_feed,
    pivot_cells_to_records,
)

# Headers of the allocation sheet and the two pipe length sheets. Both length sheets hold values in metres.
ALLOCATION_HEADERS = {
    "area_code": "loc_sec",
    "zone_name": "NOM_ETAGE",
    "percentage": "Pourcentage",
}
ZONE_LENGTH_HEADERS = {"zone_name": "NOM_ETAGE", "metres": "Lineaire (km)"}
SECTOR_LENGTH_HEADERS = {"sector_name": "NOM_SEC_HY", "metres": "Linéaire (m)"}

SHARE_KEY = ("area_code", "zone_code")


def flat_areas(service_units: DataFrame) -> DataFrame:
    """Return the billing areas without their nested zone weights."""
    return lists.areas(service_units).drop("zone_weights")


def flat_area_zones(service_units: DataFrame) -> DataFrame:
    """Return one row per area and zone, keeping the first weight. `share` is null until an allocation sheet sets it."""
    weights = explode_structs(
        lists.areas(service_units), "zone_weights", "position", "area_code"
    )
    return keep_first(weights, SHARE_KEY, ["position"]).select(
        *SHARE_KEY, F.lit(None).cast("double").alias("share"), "weight"
    )


def nest_service_units(
    centres: DataFrame,
    zones: DataFrame,
    sectors: DataFrame,
    areas: DataFrame,
    area_zones: DataFrame,
) -> DataFrame:
    """Combine the flat tables into the nested `service_units` schema expected by the loads and reports."""
    weights = F.sort_array(F.collect_list(F.struct("zone_code", "weight"))).alias(
        "zone_weights"
    )
    units_by_type = {
        "centre": centres,
        "zone": zones.filter(F.col("zone_code") != lists.UNKNOWN_ZONE).drop(
            "is_rollup", "is_reservoir"
        ),
        "sector": sectors.filter(F.col("sector_code") != lists.UNKNOWN_SECTOR),
        "area": areas.join(
            area_zones.groupBy("area_code").agg(weights), "area_code", "left"
        ),
    }
    return union_all(
        df.withColumn("unit_type", F.lit(unit_type)).withColumnsRenamed(
            {
                f"{unit_type}_{suffix}": f"unit_{suffix}"
                for suffix in ("id", "code", "name")
            }
        )
        for unit_type, df in units_by_type.items()
    )


def ensure_unknown_member(
    units: DataFrame, unit_type: str, unknown_code: str
) -> DataFrame:
    """Insert the unknown member (id 0) into the zones or sectors if it is not already present."""
    unknown_member = {
        f"{unit_type}_id": 0,
        f"{unit_type}_code": unknown_code,
        f"{unit_type}_name": "Inconnu",
        "is_active": True,
    }
    return insert_missing(
        units,
        create_single_row_df(units.sparkSession, **unknown_member),
        [f"{unit_type}_code"],
    )


def parse_allocation_records(cells: DataFrame, service_units: DataFrame) -> DataFrame:
    """Parse the allocation records that have an area code, adding `zone_code` (null if unmatched) and `share`.

    A share is read as a fraction, or as a percentage if greater than 1. A missing share defaults to 1, allocating
    the whole area to the zone.
    """
    records = pivot_cells_to_records(
        filter_cells_by_feed(cells, "allocation"), ALLOCATION_HEADERS
    ).withColumns(
        {
            "area_code": trim_to_null("area_code"),
            "percentage": F.coalesce(
                normalize_number_text(F.replace("percentage", F.lit("%"))), F.lit("1")
            ),
        }
    )
    double_value = F.col("percentage").cast("double")
    decimal_value = F.col("percentage").try_cast("decimal(26,18)")
    return lists.with_zone_code(
        records.filter(F.col("area_code").isNotNull()), service_units
    ).select(
        *RECORD_ORDER,
        *SHARE_KEY,
        "zone_name",
        F.when(double_value > 1, double_value / 100)
        .otherwise(double_value)
        .alias("share"),
        F.when(decimal_value > 1, decimal_value * Decimal("0.01"))
        .otherwise(decimal_value)
        .alias("exact_share"),
    )


def merge_areas(
    areas: DataFrame, records: DataFrame, service_units: DataFrame
) -> DataFrame:
    """Insert new areas from the records, assigning the next free unit ids in `area_code` order. Existing ids are kept."""
    incoming_areas = (
        records.filter(F.col("zone_code").isNotNull()).select("area_code").distinct()
    )
    existing_ids = areas.select("area_id").union(service_units.select("unit_id"))
    new_areas = assign_surrogate_keys(
        incoming_areas.join(areas, "area_code", "left_anti"),
        "area_id",
        order=["area_code"],
        taken=existing_ids,
    )
    return areas.unionByName(
        new_areas.withColumns(
            {"area_name": F.col("area_code"), "is_active": F.lit(True)}
        )
    )


def merge_area_zones(area_zones: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the area-zone weights from the allocation sheet.

    A pair's weight is its last share divided by the sum of all its area's shares in known zones.
    """
    pair_shares = (
        records.filter(F.col("zone_code").isNotNull())
        .groupBy(*SHARE_KEY)
        .agg(
            F.max_by(F.struct("share", "exact_share"), F.struct(*RECORD_ORDER)).alias(
                "last"
            ),
            F.sum("exact_share").alias("total"),
        )
    )
    area_totals = pair_shares.groupBy("area_code").agg(
        F.sum("total").try_cast("decimal(34,20)").alias("area_total")
    )
    weight = divide_and_round(F.col("last.exact_share"), F.col("area_total"), places=4)
    updates = lookup(
        pair_shares, area_totals, "area_code", "inner", spread_by="zone_code"
    ).select(*SHARE_KEY, "last.share", weight.try_cast("decimal(6,4)").alias("weight"))
    existing_weights = area_zones.withColumn("share", F.lit(None).cast("double"))
    return merge_rows(existing_weights, updates, SHARE_KEY).drop(CHANGE_TYPE)


def parse_zone_length_records(cells: DataFrame, service_units: DataFrame) -> DataFrame:
    """Parse the zone length sheet, adding `zone_code` (null if unmatched) and `length_km` (null if unparseable)."""
    records = pivot_cells_to_records(
        filter_cells_by_feed(cells, "zone_lengths"), ZONE_LENGTH_HEADERS
    )
    return _convert_to_kilometres(
        lists.with_zone_code(records.filter(~is_blank("zone_name")), service_units)
    )


def parse_sector_length_records(
    cells: DataFrame, service_units: DataFrame
) -> DataFrame:
    """Parse the sector length sheet, adding `sector_code` (null if unmatched) and `length_km` (null if unparseable)."""
    records = pivot_cells_to_records(
        filter_cells_by_feed(cells, "sector_lengths"), SECTOR_LENGTH_HEADERS
    )
    return _convert_to_kilometres(with_sector_code(records, service_units))


def with_sector_code(records: DataFrame, service_units: DataFrame) -> DataFrame:
    """Drop records with a blank `sector_name` and look up `sector_code` for the rest (null if unmatched).

    Either of a sector's two names can match. If several sectors match, the one with the lowest id is used.
    """
    sector_names = lists.sectors(service_units).withColumn(
        "name", F.explode(F.array("sector_name", "second_name"))
    )
    sector_lookup = sector_names.groupBy(folded("name").alias("spelling")).agg(
        F.min_by("sector_code", "sector_id").alias("sector_code")
    )
    normalised_records = records.filter(~is_blank("sector_name")).withColumn(
        "spelling", folded("sector_name")
    )
    return lookup(
        normalised_records, sector_lookup, "spelling", spread_by="row_no"
    ).drop("spelling")


def update_lengths(units: DataFrame, records: DataFrame, code_column: str) -> DataFrame:
    """Update each zone's or sector's length from its last valid record and add `was_updated`. No rows are inserted."""
    valid_records = records.filter(
        F.col(code_column).isNotNull() & F.col("length_km").isNotNull()
    )
    latest_lengths = keep_last(valid_records, [code_column], RECORD_ORDER).select(
        code_column, F.col("length_km").alias("listed_km")
    )
    updated_cols = {
        "length_km": F.coalesce("listed_km", "length_km"),
        "was_updated": F.col("listed_km").isNotNull(),
    }
    return (
        units.join(latest_lengths, code_column, "left")
        .withColumns(updated_cols)
        .select(*units.columns, "was_updated")
    )


def unmatched_names(
    records: DataFrame, name_column: str, code_column: str
) -> DataFrame:
    """Return the names in a sheet that match no existing zone or sector, with their record counts."""
    return (
        records.filter(F.col(code_column).isNull())
        .groupBy(name_column)
        .agg(F.count("*").alias("row_count"))
    )


def group_linked_zones(service_units: DataFrame) -> DataFrame:
    """Group zones into connected components linked by shared billing areas, each identified by its lowest zone code.

    Weights only estimate how an area's consumption splits across zones, so a balance is exact only for a whole group.
    """
    zones = lists.zones(service_units).select("zone_code")
    area_zones = lists.areas(service_units).select(
        "area_code", F.explode("zone_weights.zone_code").alias("zone_code")
    )
    area_zones = lookup(
        area_zones, zones, "zone_code", "left_semi", spread_by="area_code"
    )
    # Link each zone to its area's lowest zone code, which connects them all without generating an edge for every pair.
    hubs = area_zones.groupBy("area_code").agg(F.min("zone_code").alias("hub"))
    components = connected_components(
        area_zones.join(hubs, "area_code"), "zone_code", "hub"
    )
    areas_per_hub = hubs.groupBy(F.col("hub").alias("zone_code")).agg(
        F.count("*").alias("areas")
    )
    zone_groups = materialize(
        zones.join(
            components.withColumnRenamed("node", "zone_code"), "zone_code", "left"
        )
        .join(areas_per_hub, "zone_code", "left")
        .select(
            "zone_code",
            F.coalesce("component", "zone_code").alias("group_code"),
            "areas",
        )
    )
    group_sizes = zone_groups.groupBy("group_code").agg(
        F.count("*").alias("group_zones"),
        F.coalesce(F.sum("areas"), F.lit(0)).alias("group_areas"),
    )
    return lookup(
        zone_groups, group_sizes, "group_code", "inner", spread_by="zone_code"
    ).select("zone_code", "group_code", "group_zones", "group_areas")


def _convert_to_kilometres(records: DataFrame) -> DataFrame:
    return records.withColumn("length_km", parse_number("metres") / 1000).drop("metres")
