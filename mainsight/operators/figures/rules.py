"""Constants and helpers shared by workbook figures and manually entered figures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.operators.lists import COMPLAINTS

WORKBOOK_ORIGIN = "excel_legacy"
ENTRY_ORIGIN = "streamlit"

# Validation outcomes that are not reject reasons: the figure is loaded, or there is no value to load.
VALID = "valide"
EMPTY = "vide"

FIGURE_KEY = ("period_month", "province_code", "centre_code", "type_code")
VALUE_COLUMNS = ("raw_value", "complaint_count", "outage_hours", "handling_days")

# Target column for a complaint's value, keyed by the unit of its type.
COMPLAINT_COLUMNS = {
    "count": "complaint_count",
    "hours": "outage_hours",
    "days": "handling_days",
}

# Reject reason for figures of a retired type, keyed by data type.
RETIRED_TYPE_REASONS = {
    "indicateurs": "id_type_indicateur_introuvable",
    "reclamations": "id_type_reclamation_introuvable",
}


def build_complaint_columns(value: Column, unused: float | None) -> dict[str, Column]:
    """Build the three complaint columns from each row's `data_type` and `unit`; all are null for indicators.

    The column matching the unit gets `value` (counts are truncated) and the other two get `unused`.
    """
    columns = {
        name: F.when(
            F.col("data_type") == COMPLAINTS,
            F.when(F.col("unit") == unit, value).otherwise(unused),
        )
        for unit, name in COMPLAINT_COLUMNS.items()
    }
    return columns | {"complaint_count": columns["complaint_count"].try_cast("bigint")}


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the cells or lines that failed validation, with `outcome` renamed to `reject_reason`."""
    return validated_df.filter(~F.col("outcome").isin(VALID, EMPTY)).withColumnRenamed(
        "outcome", "reject_reason"
    )
