"""On-demand loads that update the stored reference lists from spreadsheets.

Each list is initialised from `measure_points` or `service_units`. Once it has been written to the warehouse, later
loads update that copy, and `apply_reference_updates` supplies it to the feeds and reports. Each stored row includes a
snapshot of its source row, so a value that later changes in the input table overwrites the stored one, while
spreadsheet updates to other values are preserved. New rows are inserted. A label, membership or weight is deleted when
it is removed from its parent point or area.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.operators import lists
from mainsight.operators.core.merge import (
    CHANGE_TYPE,
    SOURCE_ROW,
    merge_source_changes,
    with_source_row,
)
from mainsight.operators.quality.integrity import repeated_keys
from mainsight.operators.reference_data import aliases, network, points
from mainsight.operators.reference_data.calendar import build_date_dimension
from mainsight.plans.runs import Run
from mainsight.session import materialize, materialize_as_table, together
from mainsight.sources.inputs import Inputs
from mainsight.sources.sheets import filter_cells_by_feed, require_columns
from mainsight.storage.warehouse import Warehouse

INPUT_LISTS = ("measure_points", "service_units", "code_lists")

_POINT_LISTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "points": points.flat_points,
    "channel_labels": points.flat_labels,
    "point_groups": points.flat_groups,
    "group_members": points.flat_members,
}
_UNIT_LISTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "zones": lists.zones,
    "sectors": lists.sectors,
    "areas": network.flat_areas,
    "area_zones": network.flat_area_zones,
}
# Maps each child list to its parent list.
_PARENT_LISTS = {
    "channel_labels": "points",
    "group_members": "points",
    "area_zones": "areas",
}


def get_current_list(warehouse: Warehouse, inputs: Inputs, name: str) -> DataFrame:
    """Return a flattened reference list: the stored copy merged with any later changes in the input tables."""
    table = warehouse.table(name)
    source = _get_source_list(inputs, name)
    if not table.exists():
        return source
    stored = table.read()
    if parent_name := _PARENT_LISTS.get(name):
        deleted = stored.filter(F.col(SOURCE_ROW).isNotNull()).join(
            source, list(table.key), "left_anti"
        )
        deleted = deleted.join(
            _get_source_list(inputs, parent_name),
            list(warehouse.table(parent_name).key),
            "left_semi",
        )
        stored = stored.join(deleted, list(table.key), "left_anti").select(
            stored.columns
        )
    return merge_source_changes(stored, source, table.key)


def apply_reference_updates(warehouse: Warehouse, inputs: Inputs) -> Inputs:
    """Return `inputs` with the stored reference list updates and the accepted aliases applied."""

    def get_updated_lists(names: dict) -> list[DataFrame]:
        any_stored = any(warehouse.table(name).exists() for name in names)
        return (
            [get_current_list(warehouse, inputs, name) for name in names]
            if any_stored
            else []
        )

    updates = {}
    if point_lists := get_updated_lists(_POINT_LISTS):
        updates["measure_points"] = materialize(
            points.nest_measure_points(*point_lists)
        )
    if unit_lists := get_updated_lists(_UNIT_LISTS):
        updates["service_units"] = materialize(
            network.nest_service_units(
                lists.get_centres(inputs.service_units), *unit_lists
            )
        )
    return with_accepted_aliases(warehouse, inputs.with_tables(**updates))


def with_accepted_aliases(warehouse: Warehouse, inputs: Inputs) -> Inputs:
    """Return `inputs` with the accepted aliases added to its zones, centres and types."""
    if (accepted := warehouse.read_if_stored("accepted_aliases")) is None:
        return inputs
    units = aliases.append_aliases(
        inputs.service_units, accepted, "unit_type", "unit_code"
    )
    codes = aliases.append_aliases(inputs.code_lists, accepted, "list_name", "code")
    return inputs.with_tables(
        service_units=materialize_as_table(units),
        code_lists=materialize_as_table(codes),
    )


def store_lists(warehouse: Warehouse, inputs: Inputs) -> None:
    """Store the lists from `apply_reference_updates` for the views to read, skipping any that are unchanged."""
    updated_inputs = apply_reference_updates(warehouse, inputs)

    def store_if_changed(name: str) -> None:
        current = getattr(updated_inputs, name)
        stored = warehouse.read_if_stored(name)
        if (
            stored is None
            or stored.dtypes != current.dtypes
            or _dataframes_differ(stored, current)
        ):
            warehouse.table(name).replace(current)

    together(
        warehouse.spark, *(partial(store_if_changed, name) for name in INPUT_LISTS)
    )


def upsert_points(run: Run, inputs: Inputs) -> None:
    """Upsert the logger list and then the station list into the points."""
    merge_logger_points(run, inputs)
    merge_scada_stations(run, inputs)


def load_all(run: Run, inputs: Inputs, today: date) -> None:
    """Run all reference data loads. Nothing is written if a station or label sheet is missing a required column."""
    cells = inputs.workbook_cells
    run.together(
        lambda: require_columns(
            filter_cells_by_feed(cells, "stations"), points.STATION_HEADERS
        ),
        lambda: require_columns(
            filter_cells_by_feed(cells, "labels"), points.LABEL_HEADERS
        ),
    )

    def load_points_and_groups() -> None:
        upsert_points(run, inputs)
        merge_point_groups(run, inputs)

    run.together(
        load_points_and_groups,
        lambda: load_area_bridge(run, inputs),
        lambda: merge_channel_labels(run, inputs),
        lambda: update_zone_lengths(run, inputs),
        lambda: update_sector_lengths(run, inputs),
        lambda: build_calendar(run.warehouse, inputs, today),
    )


def build_calendar(warehouse: Warehouse, inputs: Inputs, today: date) -> None:
    """Rebuild the date dimension and overwrite the `calendar` table."""
    warehouse.table("calendar").replace(
        build_date_dimension(inputs.entry_batches, today)
    )


def merge_logger_points(run: Run, inputs: Inputs) -> DataFrame:
    """Upsert the logger list into the points and return them with their `change_type`."""
    records = materialize(points.parse_logger_records(inputs.workbook_cells))
    merged = points.merge_loggers(
        get_current_list(run.warehouse, inputs, "points"), records
    )
    return _store_merged(
        run,
        inputs,
        "points",
        merged,
        "repeated_loggers",
        repeated_keys(records, ["point_code"]),
    )


def merge_scada_stations(run: Run, inputs: Inputs) -> DataFrame:
    """Upsert the station list into the points and return them with their `change_type`."""
    records = materialize(points.parse_station_records(inputs.workbook_cells))
    merged = points.merge_stations(
        get_current_list(run.warehouse, inputs, "points"), records
    )
    return _store_merged(
        run,
        inputs,
        "points",
        merged,
        "repeated_stations",
        repeated_keys(records, ["point_code"]),
    )


def merge_channel_labels(run: Run, inputs: Inputs) -> DataFrame:
    """Upsert the label list into the channel labels and return them with their `change_type`."""
    records = materialize(points.parse_label_records(inputs.workbook_cells))
    merged = points.merge_labels(
        get_current_list(run.warehouse, inputs, "channel_labels"), records
    )
    return _store_merged(
        run,
        inputs,
        "channel_labels",
        merged,
        "repeated_labels",
        repeated_keys(records, points.LABEL_KEY),
    )


def merge_point_groups(run: Run, inputs: Inputs) -> None:
    """Create the groups named in the station list, and add as members the stations that are or will become points."""
    warehouse = run.warehouse
    records = materialize(points.parse_station_records(inputs.workbook_cells))
    known_points = points.merge_stations(
        get_current_list(warehouse, inputs, "points"), records
    ).select("point_code")
    sheet_members = points.extract_group_members(records)
    groups, members = (
        get_current_list(warehouse, inputs, name)
        for name in ("point_groups", "group_members")
    )
    run.together(
        lambda: _replace_list(
            warehouse,
            inputs,
            "point_groups",
            points.merge_groups(groups, sheet_members),
        ),
        lambda: _replace_list(
            warehouse,
            inputs,
            "group_members",
            points.merge_members(members, sheet_members, known_points),
        ),
        lambda: run.report(
            "members_without_point",
            sheet_members.join(known_points, "point_code", "left_anti"),
        ),
    )


def load_area_bridge(run: Run, inputs: Inputs) -> None:
    """Insert new billing areas from the allocation sheet and update the area-to-zone allocation weights."""
    warehouse = run.warehouse
    units = with_accepted_aliases(run.warehouse, inputs).service_units
    records = materialize(
        network.parse_allocation_records(inputs.workbook_cells, units)
    )
    areas, area_zones = (
        get_current_list(warehouse, inputs, name) for name in ("areas", "area_zones")
    )
    run.together(
        lambda: _replace_list(
            warehouse, inputs, "areas", network.merge_areas(areas, records, units)
        ),
        lambda: _replace_list(
            warehouse,
            inputs,
            "area_zones",
            network.merge_area_zones(area_zones, records),
        ),
        lambda: run.report(
            "unknown_allocation_zones",
            network.unmatched_names(records, "zone_name", "zone_code"),
        ),
    )


def update_zone_lengths(run: Run, inputs: Inputs) -> DataFrame:
    """Update the zones' pipe lengths and return the zones with a `was_updated` flag."""
    units = with_accepted_aliases(run.warehouse, inputs).service_units
    records = network.parse_zone_length_records(inputs.workbook_cells, units)
    return _update_lengths(run, inputs, "zone", records, lists.UNKNOWN_ZONE)


def update_sector_lengths(run: Run, inputs: Inputs) -> DataFrame:
    """Update the sectors' pipe lengths and return the sectors with a `was_updated` flag."""
    records = network.parse_sector_length_records(
        inputs.workbook_cells, inputs.service_units
    )
    return _update_lengths(run, inputs, "sector", records, lists.UNKNOWN_SECTOR)


def _get_source_list(inputs: Inputs, name: str) -> DataFrame:
    if name in _POINT_LISTS:
        return _POINT_LISTS[name](inputs.measure_points)
    return _UNIT_LISTS[name](inputs.service_units)


def _replace_list(
    warehouse: Warehouse, inputs: Inputs, name: str, updated: DataFrame
) -> None:
    table = warehouse.table(name)
    table.replace(with_source_row(updated, _get_source_list(inputs, name), table.key))


def _dataframes_differ(left: DataFrame, right: DataFrame) -> bool:
    return not left.exceptAll(right).union(right.exceptAll(left)).isEmpty()


def _store_merged(
    run: Run,
    inputs: Inputs,
    table_name: str,
    merged: DataFrame,
    finding: str,
    duplicates: DataFrame,
) -> DataFrame:
    run.together(
        lambda: _replace_list(
            run.warehouse, inputs, table_name, merged.drop(CHANGE_TYPE)
        ),
        lambda: run.report(finding, duplicates),
    )
    return merged


def _update_lengths(
    run: Run, inputs: Inputs, unit_type: str, records: DataFrame, unknown_code: str
) -> DataFrame:
    """Update and store the pipe lengths of the zones or sectors.

    Unlike the returned DataFrame, the stored table includes the unknown member, which facts without a zone or sector
    reference.
    """
    table_name, key_column, records = (
        f"{unit_type}s",
        f"{unit_type}_code",
        materialize(records),
    )
    updated = network.update_lengths(
        get_current_list(run.warehouse, inputs, table_name), records, key_column
    )
    with_unknown_member = network.ensure_unknown_member(
        updated.drop("was_updated"), unit_type, unknown_code
    )
    run.together(
        lambda: _replace_list(run.warehouse, inputs, table_name, with_unknown_member),
        lambda: run.report(
            f"unknown_{table_name}",
            network.unmatched_names(records, f"{unit_type}_name", key_column),
        ),
    )
    return updated.filter(F.col(key_column) != unknown_code)
