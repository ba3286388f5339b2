"""Find workbook names that are missing from the reference lists and suggest fuzzy matches for them."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.functions.logic import map_values
from mainsight.functions.text import folded, is_blank, normalize_case_and_whitespace
from mainsight.operators import balance, lists
from mainsight.operators.core.frames import union_all
from mainsight.operators.core.spelling import find_fuzzy_matches
from mainsight.operators.figures import workbooks
from mainsight.operators.reference_data import network
from mainsight.session import materialize_as_table
from mainsight.sources.sheets import filter_cells_by_feed, pivot_cells_to_records

_FEEDS_WITH_ZONE_COLUMN = ("history", "allocation", "zone_lengths")


def suggest_name_matches(
    cells: DataFrame,
    service_units: DataFrame,
    code_lists: DataFrame,
    count: int = 3,
    max_distance: int = 5,
    max_share: Fraction = Fraction(1, 3),
    unmatched: DataFrame | None = None,
) -> DataFrame:
    """Suggest the closest members of the relevant list for each unmatched name, so a reviewer can add the missing alias.

    A name with no match within the thresholds gets one row with `suggestion_no` 0. Pass a precomputed
    `unmatched_names` result for these tables as `unmatched` to avoid rescanning the workbooks.
    """
    if unmatched is None:
        unmatched = unmatched_names(cells, service_units, code_lists)
    names = materialize_as_table(unmatched.drop("written").distinct())
    matches = find_fuzzy_matches(
        names,
        get_known_spellings(service_units, code_lists),
        count,
        max_distance,
        max_share,
    )
    return names.join(matches, ["scope", "name"], "left").select(
        F.col("scope").alias("list_name"),
        F.col("name").alias("unmatched_name"),
        F.coalesce("rank", F.lit(0)).alias("suggestion_no"),
        F.col("code").alias("suggested_code"),
        "distance",
    )


def unmatched_names(
    cells: DataFrame, service_units: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return each normalised `name` with no match in its reference list (`scope`), one row per `written` variant."""
    tabular_cells = cells.filter(F.col("feed").isin(*_FEEDS_WITH_ZONE_COLUMN))
    supply_row_headers = filter_cells_by_feed(cells, "supply").filter(
        (F.col("col_no") == 0) & (F.col("row_no") > 1)
    )
    zone_records = pivot_cells_to_records(
        tabular_cells, {"zone_name": balance.HISTORY_HEADERS["zone_name"]}
    )
    zone_names = union_all(
        [
            zone_records,
            supply_row_headers.select("row_no", F.col("cell_text").alias("zone_name")),
        ]
    )

    def get_name_if_unmatched(prefix: str) -> Column:
        return F.when(F.col(f"{prefix}_code").isNull(), F.col(f"{prefix}_name"))

    indicator_cells = workbooks.validate_cells(
        workbooks.select_indicator_cells(cells), service_units, code_lists
    )
    indicator_cells = indicator_cells.withColumnsRenamed(
        {"sheet_name": "centre_name", "item_label": "type_name"}
    )
    type_list_name = map_values(
        F.col("data_type"),
        {data_type: name for name, data_type in lists.DATA_TYPES.items()},
    )
    unmatched_dfs = [
        lists.with_zone_code(zone_names, service_units).select(
            F.lit("zone"), get_name_if_unmatched("zone")
        ),
        network.parse_sector_length_records(cells, service_units).select(
            F.lit("sector"), get_name_if_unmatched("sector")
        ),
        indicator_cells.select(
            F.stack(
                F.lit(2),
                F.lit("centre"),
                get_name_if_unmatched("centre"),
                type_list_name,
                get_name_if_unmatched("type"),
            )
        ),
    ]
    names = union_all(df.toDF("scope", "name") for df in unmatched_dfs).filter(
        ~is_blank("name")
    )
    return names.withColumns(
        {"name": folded("name"), "written": normalize_case_and_whitespace("name")}
    ).distinct()


def get_known_spellings(service_units: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return every normalised `spelling` of each active or inactive member, with its list (`scope`) and `code`."""
    unit_names = F.when(
        F.col("unit_type") == "sector", F.array("unit_name", "second_name")
    ).otherwise(F.col("aliases"))
    unit_spellings = service_units.filter(F.col("unit_type") != "area").select(
        "unit_type", "unit_code", F.explode(unit_names)
    )
    type_members = code_lists.filter(F.col("list_name").isin(*lists.DATA_TYPES))
    spellings = unit_spellings.union(
        type_members.select("list_name", "code", F.explode("aliases"))
    ).toDF("scope", "code", "spelling")
    return spellings.dropna().withColumn("spelling", folded("spelling"))
