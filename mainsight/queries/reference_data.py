"""Queries and loads for the reference tables: calendar, points, labels, groups, areas, zones and sectors."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from mainsight.operators import lists
from mainsight.operators.core.lookup import lookup
from mainsight.operators.core.merge import CHANGE_TYPE, SOURCE_ROW
from mainsight.operators.quality.integrity import count_table_rows
from mainsight.operators.reference_data import aliases, network, suggestions
from mainsight.plans import name_choices, reference_data
from mainsight.plans.runs import Run
from mainsight.queries.defaults import AS_OF
from mainsight.session import materialize_as_table
from mainsight.sources.inputs import Inputs
from mainsight.storage.warehouse import Warehouse

_COUNTED_TABLES = (
    "calendar",
    "points",
    "channel_labels",
    "group_members",
    "areas",
    "area_zones",
    "zones",
    "sectors",
)


def reference_data_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Create or update all reference tables; return their row counts."""
    run = _create_run(spark, warehouse_dir)
    reference_data.load_all(run, Inputs(spark, data_dir), as_of.date())
    return count_table_rows(
        {name: run.warehouse.read(name) for name in _COUNTED_TABLES}
    )


def calendar_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Store and return the calendar with French labels, holidays, current-period flags and entry periods."""
    warehouse = Warehouse(spark, warehouse_dir)
    reference_data.build_calendar(warehouse, Inputs(spark, data_dir), as_of.date())
    return warehouse.read("calendar")


def logger_points_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the logger list into the measuring points; return all points with their change type."""
    return reference_data.merge_logger_points(
        _create_run(spark, warehouse_dir), Inputs(spark, data_dir)
    ).select(
        "point_code",
        "point_name",
        "source_code",
        "point_group",
        "latitude",
        "longitude",
        "is_pressure",
        "is_flow",
        "is_reservoir",
        "is_regulator",
        "is_upstream",
        "is_downstream",
        "is_active",
        CHANGE_TYPE,
    )


def scada_stations_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the SCADA station list into the measuring points; return all points with their change type."""
    return reference_data.merge_scada_stations(
        _create_run(spark, warehouse_dir), Inputs(spark, data_dir)
    ).select(
        "point_code",
        "point_name",
        "source_code",
        "point_group",
        "is_reservoir",
        "is_regulator",
        "is_upstream",
        "is_downstream",
        "is_aggregate",
        "is_active",
        CHANGE_TYPE,
    )


def channel_labels_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the display labels of logger channels; return all labels with their change type."""
    return reference_data.merge_channel_labels(
        _create_run(spark, warehouse_dir), Inputs(spark, data_dir)
    )


def point_groups_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the groups named in the station list and add their members; return all memberships."""
    run = _create_run(spark, warehouse_dir)
    reference_data.merge_point_groups(run, Inputs(spark, data_dir))
    group_order = run.warehouse.read("point_groups").select(
        "group_name", "display_order"
    )
    return lookup(
        run.warehouse.read("group_members").drop(SOURCE_ROW),
        group_order,
        "group_name",
        spread_by="point_code",
    )


def area_bridge_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the allocation sheet into the area-zone bridge table, assigning IDs to new areas; return all weights."""
    run = _create_run(spark, warehouse_dir)
    reference_data.load_area_bridge(run, Inputs(spark, data_dir))
    weights = run.warehouse.read("area_zones").join(
        run.warehouse.read("areas"), "area_code"
    )
    return weights.select("area_code", "zone_code", "area_id", "share", "weight")


def zone_lengths_update(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update zone pipe lengths from the spreadsheet; return all zones."""
    return reference_data.update_zone_lengths(
        _create_run(spark, warehouse_dir), Inputs(spark, data_dir)
    ).select(
        "zone_code",
        "zone_name",
        "length_km",
        "was_updated",
        "is_active",
        "is_rollup",
        "is_reservoir",
    )


def sector_lengths_update(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update sector pipe lengths, matching on either of a sector's two names; return all sectors."""
    return reference_data.update_sector_lengths(
        _create_run(spark, warehouse_dir), Inputs(spark, data_dir)
    ).select("sector_code", "sector_name", "length_km", "was_updated", "is_active")


def zone_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active pressure zones, with roll-up zones and reservoirs flagged."""
    return lists.zone_catalog(Inputs(spark, data_dir).service_units)


def sector_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active sectors, with pipe length rounded to the nearest metre."""
    return lists.sector_catalog(Inputs(spark, data_dir).service_units)


def linked_zone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pressure zones into connected components linked by shared billing areas."""
    return network.group_linked_zones(Inputs(spark, data_dir).service_units)


def name_suggestions(
    spark: SparkSession,
    data_dir: str,
    max_distance: int = 5,
    max_share: Fraction = Fraction(1, 3),
) -> DataFrame:
    """Suggest the three closest zones, sectors, centres or types for each unmatched name in the workbooks."""
    inputs = Inputs(spark, data_dir)
    tables = inputs.workbook_cells, inputs.service_units, inputs.code_lists
    return suggestions.suggest_name_matches(
        *tables, max_distance=max_distance, max_share=max_share
    )


def alias_suggestions_apply(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    max_distance: int = 1,
) -> DataFrame:
    """Accept unambiguous name suggestions as aliases and load the rows that now match; return each name's outcome.

    A name with a null `accepted_code` needs manual review, with its closest match as the starting point.
    """
    inputs = Inputs(spark, data_dir)
    run = _create_run(spark, warehouse_dir)
    tables = inputs.workbook_cells, inputs.service_units, inputs.code_lists
    unmatched = materialize_as_table(suggestions.unmatched_names(*tables))
    candidates = materialize_as_table(
        suggestions.suggest_name_matches(*tables, unmatched=unmatched)
    )
    known_spellings = suggestions.get_known_spellings(
        inputs.service_units, inputs.code_lists
    )
    name_choices.accept_choices(
        run,
        inputs,
        aliases.select_unambiguous_matches(candidates, known_spellings, max_distance),
        unmatched,
    )
    name_choices.reload_workbooks(run, inputs)
    join_keys = ["list_name", "unmatched_name"]
    accepted = (
        run.warehouse.read("accepted_aliases")
        .select(*aliases.CHOICE_COLUMNS)
        .distinct()
        .toDF(*join_keys, "accepted_code")
    )
    return (
        candidates.filter("suggestion_no <= 1")
        .drop("suggestion_no")
        .join(accepted, join_keys, "left")
    )


def _create_run(spark: SparkSession, warehouse_dir: str | None) -> Run:
    return Run(Warehouse(spark, warehouse_dir), "reference_data")
