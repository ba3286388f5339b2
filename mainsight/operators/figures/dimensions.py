"""Dimension tables referenced by the figures: centres, indicator types and complaint types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.keys import custom_type_code
from mainsight.functions.text import trim_whitespace
from mainsight.operators import lists
from mainsight.operators.core.frames import create_single_row_df
from mainsight.operators.core.merge import insert_missing
from mainsight.operators.core.selection import keep_first
from mainsight.operators.entries.states import APPROVED

CUSTOM_TYPE_PREFIX = "DIVERS_CUSTOM_"
DEFAULT_CUSTOM_CATEGORY = "Reclamation_Divers"
ALL_PROVINCES = "ALL"


def published_type_code() -> Column:
    """Return a type's warehouse code: derived from the title for custom complaints, otherwise its `type_code`."""
    return F.when(_is_custom_complaint(), custom_type_code("title")).otherwise(
        F.col("type_code")
    )


def build_centre_dimension(
    service_units: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return the centres of known provinces, plus a synthetic member for province totals."""
    known_centres = lists.get_centres_by_code(service_units).join(
        lists.get_provinces(code_lists), "province_code", "left_semi"
    )
    centres = known_centres.select(
        "centre_code", "centre_name", "category", "province_code"
    )
    total_row = create_single_row_df(
        centres.sparkSession,
        centre_code=lists.PROVINCE_TOTAL,
        province_code=ALL_PROVINCES,
    )
    return insert_missing(centres, total_row, ["centre_code"])


def build_indicator_type_dimension(code_lists: DataFrame) -> DataFrame:
    """Return the active indicator types."""
    return _get_active_types(code_lists, lists.INDICATORS)


def get_known_complaint_types(
    code_lists: DataFrame, stored_types: DataFrame | None
) -> DataFrame:
    """Return the active complaint types plus the stored custom types, kept unchanged because figures reference them."""
    active_types = _get_active_types(code_lists, lists.COMPLAINTS)
    return (
        active_types
        if stored_types is None
        else insert_missing(
            active_types, stored_types.filter("is_custom"), ["type_code"]
        )
    )


def complaint_types(
    code_lists: DataFrame, lines: DataFrame, stored_types: DataFrame | None = None
) -> DataFrame:
    """Return the known complaint types plus a custom type for each new free-text title used by an approved line.

    A new custom type takes its spelling from the earliest approved line that uses it.
    """
    known_types = get_known_complaint_types(code_lists, stored_types)
    first_uses = (
        lines.filter(
            (F.col("line_state") == APPROVED)
            & F.col("type_code").startswith(CUSTOM_TYPE_PREFIX)
        )
        .groupBy("type_code")
        .agg(F.min("line_id").alias("line_id"))
    )
    used_types = (
        lists.get_figure_types(code_lists)
        .filter(F.col("is_active") & _is_custom_complaint())
        .join(first_uses, "type_code")
    )
    custom_types = used_types.select(
        custom_type_code("title").alias("type_code"),
        trim_whitespace("title").alias("title"),
        F.coalesce("category", F.lit(DEFAULT_CUSTOM_CATEGORY)).alias("category"),
        "unit",
        F.lit(True).alias("is_custom"),
        "line_id",
    ).filter(F.col("type_code").isNotNull())
    return insert_missing(
        known_types,
        keep_first(custom_types, ["type_code"], ["line_id"]).drop("line_id"),
        ["type_code"],
    )


def _is_custom_complaint() -> Column:
    return (F.col("data_type") == lists.COMPLAINTS) & F.col("type_code").startswith(
        CUSTOM_TYPE_PREFIX
    )


def _get_active_types(code_lists: DataFrame, data_type: str) -> DataFrame:
    active_types = lists.get_figure_types(code_lists).filter(
        F.col("is_active") & (F.col("data_type") == data_type)
    )
    return active_types.select(
        "type_code", "title", "category", "unit", F.lit(False).alias("is_custom")
    )
