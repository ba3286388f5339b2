"""Parse provincial workbooks, which have one sheet per centre, each with an indicator block and a complaint block.

Provinces, centres and types are matched on the label cells in column 0, and months are parsed from the header cells.
Blocks are unpivoted only afterwards, which avoids repeating the text matching for every figure.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.functions.dates import parse_month_header
from mainsight.functions.logic import first_match, map_values
from mainsight.functions.numbers import parse_number
from mainsight.functions.text import folded, is_blank, trim_whitespace
from mainsight.operators import lists
from mainsight.operators.core.frames import with_columns_no_pushdown
from mainsight.operators.core.lookup import lookup
from mainsight.operators.core.selection import keep_last
from mainsight.operators.figures import rules
from mainsight.sources.sheets import CELL_ORDER, filter_cells_by_feed


class BlockLayout(NamedTuple):
    """Row range of a block within a sheet: a header row followed by data rows up to `last_row`."""

    header_row: int
    last_row: int


BLOCK_LAYOUTS = {
    lists.INDICATORS: BlockLayout(0, 22),
    lists.COMPLAINTS: BlockLayout(23, 34),
}
PROVINCE_TOTAL_SHEET = "Recap DP"

_UNKNOWN_LABEL_REASONS = {
    lists.INDICATORS: "libelle_indicateur_inconnu",
    lists.COMPLAINTS: "libelle_reclamation_inconnu",
}
# Landed files in different folders may share a name, so blocks are keyed by file path.
_BLOCK_KEY = ("file_path", "sheet_name", "data_type")


def select_indicator_cells(workbook_cells: DataFrame) -> DataFrame:
    """Filter the extracted spreadsheet cells to those from indicator workbooks."""
    return filter_cells_by_feed(workbook_cells, "kpi").withColumn(
        "file_path", F.col("file_name")
    )


def files_without_province(cells: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return the workbooks that are skipped because their file name matches no province."""
    files = _with_province(
        cells.select("file_path", "file_name").distinct(), code_lists
    )
    return files.filter(F.col("province_code").isNull()).select("file_path")


def extract_block_cells(cells: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return one row per labelled row and month column of each block, even where the cell itself is missing."""
    return _expand_labels_by_month(_extract_row_labels(cells, code_lists), cells)


def validate_cells(
    cells: DataFrame, service_units: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return the `extract_block_cells` rows with centre, type, value and `outcome` (valid, empty or reject reason)."""
    centre_spellings = lists.spellings(
        lists.get_centres(service_units), "centre_code", folded("alias")
    )
    figure_types = lists.get_figure_types(code_lists)
    type_spellings = lists.spellings(
        figure_types, "type_code", folded("alias"), "data_type"
    ).join(figure_types.select("type_code", "unit", "is_active"), "type_code")
    is_total_sheet = F.col("sheet_name") == PROVINCE_TOTAL_SHEET
    labels = _extract_row_labels(cells, code_lists).withColumn(
        "spelling", folded("sheet_name")
    )
    resolved_labels = (
        lookup(labels, centre_spellings, "spelling", spread_by="file_path")
        .withColumn(
            "centre_code",
            F.when(is_total_sheet, lists.PROVINCE_TOTAL).otherwise(
                F.col("centre_code")
            ),
        )
        .withColumn("spelling", folded("item_label"))
        .join(type_spellings, ["spelling", "data_type"], "left")
        .drop("spelling")
    )
    data_type = F.col("data_type")
    validation_rules = [
        (F.col("centre_code").isNull(), "centre_non_reconnu"),
        (F.col("type_code").isNull(), map_values(data_type, _UNKNOWN_LABEL_REASONS)),
        (F.col("raw_value").isNull(), rules.EMPTY),
        (~F.col("is_active"), map_values(data_type, rules.RETIRED_TYPE_REASONS)),
    ]
    figures = with_columns_no_pushdown(
        _expand_labels_by_month(resolved_labels, cells),
        raw_value=parse_number("cell_text"),
    )
    return figures.withColumn(
        "outcome", first_match(validation_rules, rules.VALID)
    ).drop("is_active")


def build_workbook_figures(validated_cells: DataFrame) -> DataFrame:
    """Build one figure per month, province, centre and type from the last valid cell.

    An empty cell in a later revision therefore never overwrites an earlier value.
    """
    valid_cells = validated_cells.filter(F.col("outcome") == rules.VALID)
    latest_cells = keep_last(
        valid_cells, [*rules.FIGURE_KEY, "data_type"], [*CELL_ORDER, "file_path"]
    )
    return latest_cells.withColumns(
        rules.build_complaint_columns(F.col("raw_value"), unused=None)
    ).select(
        *rules.FIGURE_KEY,
        "data_type",
        *rules.VALUE_COLUMNS,
        F.lit(rules.WORKBOOK_ORIGIN).alias("origin"),
        "file_name",
        F.lit(None).cast("bigint").alias("line_id"),
    )


def _with_province(df: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add `province_code` from the longest alias found in `file_name`, as one province's name may contain another's.

    The province list does not grow with the data, so its aliases are attached to every row as one small array.
    """
    aliases = lists.spellings(
        lists.get_provinces(code_lists), "province_code", folded("alias")
    )
    longest_first = F.sort_array(
        F.collect_list(F.struct(-F.length("spelling"), "province_code", "spelling"))
    )
    with_aliases = df.withColumns(
        {
            "_aliases": aliases.select(longest_first).scalar(),
            "_name": folded("file_name"),
        }
    )
    matches = F.filter(
        "_aliases", lambda alias: F.col("_name").contains(alias["spelling"])
    )
    return with_columns_no_pushdown(
        with_aliases, province_code=F.get(matches, 0)["province_code"]
    ).drop("_aliases", "_name")


def _filter_block_cells(cells: DataFrame) -> DataFrame:
    """Keep the cells inside a block, adding the block's `data_type` and an `is_header` flag."""
    row_no = F.col("row_no")
    data_type = first_match(
        (row_no.between(*layout), name) for name, layout in BLOCK_LAYOUTS.items()
    )
    is_header = row_no.isin(*(layout.header_row for layout in BLOCK_LAYOUTS.values()))
    return cells.filter(data_type.isNotNull()).withColumns(
        {"data_type": data_type, "is_header": is_header}
    )


def _extract_row_labels(cells: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return the labelled data rows of workbooks with a known province."""
    label_cells = _filter_block_cells(cells).filter(
        (F.col("col_no") == 0) & ~F.col("is_header") & ~is_blank("cell_text")
    )
    labels = label_cells.select(
        *_BLOCK_KEY,
        "file_name",
        "row_no",
        trim_whitespace("cell_text").alias("item_label"),
    )
    return _with_province(labels, code_lists).filter(F.col("province_code").isNotNull())


def _expand_labels_by_month(labels: DataFrame, cells: DataFrame) -> DataFrame:
    """Join each label to every month column of its block.

    A block column has at most 23 cells, which are aggregated into one row before the shuffle. Each of the block's
    labels (at most 22) then looks up its cell by row number.
    """
    month = F.when(
        F.col("is_header"), parse_month_header(F.col("cell_text"), F.col("cell_type"))
    )
    # Deduplicate so that a cell delivered twice does not produce a duplicate map key.
    text_by_row = F.map_from_entries(F.collect_set(F.struct("row_no", "cell_text")))
    month_columns = (
        _filter_block_cells(cells.filter(F.col("col_no") > 0))
        .groupBy(*_BLOCK_KEY, "col_no")
        .agg(F.max(month).alias("period_month"), text_by_row.alias("texts"))
        .filter(F.col("period_month").isNotNull())
    )
    # Force a sort-merge join: both sides grow with the workbooks, faster than their compressed file sizes suggest, so
    # neither is safe to broadcast.
    label_months = labels.hint("merge").join(month_columns, list(_BLOCK_KEY))
    return label_months.withColumn(
        "cell_text", F.try_element_at("texts", "row_no")
    ).drop("texts")
