"""Reference data accessors that split `service_units` and `code_lists` by entity, with entity-specific column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.logic import is_true, map_values
from mainsight.functions.text import normalize_case_and_whitespace
from mainsight.operators.core.lookup import lookup
from mainsight.operators.core.selection import keep_first

UNKNOWN_ZONE = "ETAGE_INCONNU"
UNKNOWN_SECTOR = "SECTEUR_INCONNU"
PROVINCE_TOTAL = "AGREG_DP"

INDICATORS = "indicateurs"
COMPLAINTS = "reclamations"
# Maps the `list_name` of each type list to the data type of its figures.
DATA_TYPES = {"indicator": INDICATORS, "complaint": COMPLAINTS}


def zones(service_units: DataFrame) -> DataFrame:
    """Return the pressure zones, including roll-up zones, which aggregate other zones in the same table."""
    return _deduplicate_units_by_code(service_units, "zone").select(
        F.col("unit_id").alias("zone_id"),
        F.col("unit_code").alias("zone_code"),
        F.col("unit_name").alias("zone_name"),
        "category",
        "province_code",
        "length_km",
        "is_active",
        is_true(F.col("category") == "Agrégation").alias("is_rollup"),
        is_true(F.col("category") == "Réservoir").alias("is_reservoir"),
        "aliases",
    )


def get_active_zones(service_units: DataFrame) -> DataFrame:
    """Return the active pressure zones, which are the ones shown in reports."""
    return zones(service_units).filter("is_active")


def sectors(service_units: DataFrame) -> DataFrame:
    """Return the hydraulic sectors, each with up to two names."""
    return _deduplicate_units_by_code(service_units, "sector").select(
        F.col("unit_id").alias("sector_id"),
        F.col("unit_code").alias("sector_code"),
        F.col("unit_name").alias("sector_name"),
        "second_name",
        "category",
        "province_code",
        "length_km",
        "is_active",
    )


def zone_catalog(service_units: DataFrame) -> DataFrame:
    """Return the active zones for dashboard listings."""
    return get_active_zones(service_units).drop("aliases", "is_active")


def sector_catalog(service_units: DataFrame) -> DataFrame:
    """Return the active sectors for dashboard listings, with pipe length rounded to the nearest metre."""
    return (
        sectors(service_units)
        .filter("is_active")
        .drop("is_active")
        .withColumn("length_km", F.round("length_km", 3))
    )


def areas(service_units: DataFrame) -> DataFrame:
    """Return the billing areas, with the weights used to allocate each one across pressure zones."""
    return _deduplicate_units_by_code(service_units, "area").select(
        F.col("unit_id").alias("area_id"),
        F.col("unit_code").alias("area_code"),
        F.col("unit_name").alias("area_name"),
        "is_active",
        "zone_weights",
    )


def get_centres(service_units: DataFrame) -> DataFrame:
    """Return the service centres, one row per `centre_id`."""
    return service_units.filter(F.col("unit_type") == "centre").select(
        F.col("unit_id").alias("centre_id"),
        F.col("unit_code").alias("centre_code"),
        F.col("unit_name").alias("centre_name"),
        "category",
        "province_code",
        "aliases",
    )


def get_centres_by_code(service_units: DataFrame) -> DataFrame:
    """Return the service centres, deduplicated by `centre_code`."""
    return get_centres(_deduplicate_units_by_code(service_units, "centre"))


def get_provinces(code_lists: DataFrame) -> DataFrame:
    """Return the provinces."""
    return code_lists.filter(F.col("list_name") == "province").select(
        F.col("code").alias("province_code"),
        F.col("title").alias("province_name"),
        "display_order",
        "aliases",
    )


def get_figure_types(code_lists: DataFrame) -> DataFrame:
    """Return the indicator and complaint types, including retired ones."""
    return code_lists.filter(F.col("list_name").isin(*DATA_TYPES)).select(
        F.col("code").alias("type_code"),
        map_values(F.col("list_name"), DATA_TYPES).alias("data_type"),
        "title",
        "category",
        "unit",
        "display_order",
        is_true("is_active").alias("is_active"),
        "aliases",
    )


def users(code_lists: DataFrame) -> DataFrame:
    """Return the users of the entry application."""
    return code_lists.filter(F.col("list_name") == "user").select(
        F.col("code").alias("user_code"),
        F.col("title").alias("user_name"),
        F.col("category").alias("user_role"),
        "province_code",
        "is_active",
    )


def with_user_details(
    df: DataFrame, code_lists: DataFrame, user_column: str, prefix: str
) -> DataFrame:
    """Add `<prefix>_name` and `<prefix>_role` for the user in `user_column`; only unknown users have a null name."""
    user_details = users(code_lists).select(
        F.col("user_code").alias(user_column),
        F.col("user_name").alias(f"{prefix}_name"),
        F.col("user_role").alias(f"{prefix}_role"),
    )
    return df.join(user_details, user_column, "left")


def spellings(
    reference_df: DataFrame, code_column: str, spelling: Column, *scope_columns: str
) -> DataFrame:
    """Build a lookup table from each alias's `spelling` to its code, keeping the lowest code on conflicts in a scope.

    `spelling` is an expression over the column `alias`.
    """
    aliases = reference_df.select(
        code_column, *scope_columns, F.explode("aliases").alias("alias")
    )
    return aliases.groupBy(spelling.alias("spelling"), *scope_columns).agg(
        F.min(code_column).alias(code_column)
    )


def with_zone_code(records: DataFrame, service_units: DataFrame) -> DataFrame:
    """Add `zone_code` to sheet records by matching `zone_name`, ignoring case and whitespace but not accents."""
    zone_spellings = spellings(
        zones(service_units), "zone_code", normalize_case_and_whitespace("alias")
    )
    keyed_records = records.withColumn(
        "spelling", normalize_case_and_whitespace("zone_name")
    )
    return lookup(keyed_records, zone_spellings, "spelling", spread_by="row_no").drop(
        "spelling"
    )


def _deduplicate_units_by_code(service_units: DataFrame, unit_type: str) -> DataFrame:
    """Return the units of `unit_type`, keeping the lowest id per code so that joins on the code never fan out."""
    return keep_first(
        service_units.filter(F.col("unit_type") == unit_type),
        ["unit_code"],
        ["unit_id"],
    )
