"""Convert entry lines with final approval into figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.functions.logic import first_match, map_values
from mainsight.operators import lists
from mainsight.operators.core.lookup import lookup
from mainsight.operators.core.selection import keep_last
from mainsight.operators.entries.states import APPROVED
from mainsight.operators.entries.tables import EntryTables
from mainsight.operators.figures import rules
from mainsight.operators.figures.dimensions import published_type_code
from mainsight.session import with_reliable_size_estimate


def validate_approved_lines(
    entries: EntryTables, service_units: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return each approved line with its month, location, published type and validation `outcome`.

    A line is included regardless of the state of the other lines in its batch.
    """
    provinces = lists.get_provinces(code_lists).select("province_code", "province_name")
    centres = lists.get_centres(service_units).select(
        "centre_id", "centre_code", "province_code"
    )
    batch_locations = entries.batches.select(
        "batch_id", "centre_id", "period_month"
    ).join(centres.join(provinces, "province_code", "left"), "centre_id", "left")
    figure_types = lists.get_figure_types(code_lists).select(
        "type_code",
        "data_type",
        "is_active",
        published_type_code().alias("published_code"),
    )
    data_type = F.col("data_type")
    all_complaint_values_null = F.coalesce(*rules.COMPLAINT_COLUMNS.values()).isNull()
    validation_rules = [
        (F.col("period_month").isNull(), "lot_introuvable"),
        (F.col("centre_code").isNull(), "centre_introuvable"),
        (F.col("province_name").isNull(), "province_inconnue"),
        (data_type.isNull(), "code_type_manquant"),
        (~F.col("is_active"), map_values(data_type, rules.RETIRED_TYPE_REASONS)),
        (F.col("published_code").isNull(), "libelle_manquant"),
        ((data_type == lists.INDICATORS) & F.col("raw_value").isNull(), rules.EMPTY),
        (
            (data_type == lists.COMPLAINTS) & all_complaint_values_null,
            "toutes_valeurs_null",
        ),
    ]
    return (
        lookup(
            entries.lines.filter(F.col("line_state") == APPROVED),
            with_reliable_size_estimate(batch_locations),
            "batch_id",
            spread_by="line_id",
        )
        .join(figure_types, "type_code", "left")
        .select(
            "line_id",
            "batch_id",
            *rules.FIGURE_KEY,
            "published_code",
            "data_type",
            *rules.VALUE_COLUMNS,
            first_match(validation_rules, rules.VALID).alias("outcome"),
        )
    )


def build_entry_figures(validated_lines: DataFrame) -> DataFrame:
    """Build one figure per month, centre and published type from the latest valid line."""
    valid_lines = validated_lines.filter(F.col("outcome") == rules.VALID).withColumn(
        "type_code", F.col("published_code")
    )
    return keep_last(
        valid_lines,
        ["period_month", "centre_code", "type_code", "data_type"],
        ["line_id"],
    ).select(
        *rules.FIGURE_KEY,
        "data_type",
        *rules.VALUE_COLUMNS,
        F.lit(rules.ENTRY_ORIGIN).alias("origin"),
        F.lit(None).cast("string").alias("file_name"),
        "line_id",
    )
