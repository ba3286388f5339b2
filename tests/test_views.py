"""Tests that published views persist across sessions and reflect later loads and reference data changes."""

from decimal import Decimal

from mainsight.plans.reference_data import apply_reference_updates
from mainsight.plans.views import (
    LEAK_VIEWS,
    register_published_views,
    publish_views,
    list_published_views,
)
from mainsight.queries import reference_data, sensor_feeds
from mainsight.queries.warehouse import leak_watchlist_publish
from mainsight.sources.inputs import Inputs
from mainsight.storage.warehouse import Warehouse
from tests.building import collect_sorted, make_point, make_reading, make_sheet
from tests.watching import list_table_files


def test_views_reflect_updates_and_persist_across_sessions(spark, inputs_of, warehouse):
    points = [make_point(), make_point("0002")]
    night_readings = [make_reading(f"2026-01-0{day} 03:00", 10) for day in (1, 2, 3)]
    watchlist_df = leak_watchlist_publish(
        spark,
        inputs_of(sensor_readings=night_readings, measure_points=points),
        warehouse.root,
    )
    assert collect_sorted(watchlist_df, "point_code", "alarm_nights") == [
        ("0001", 0),
        ("0002", 0),
    ]

    leak_inputs = inputs_of(
        sensor_readings=[make_reading("2026-01-04 03:00", 16)], measure_points=points
    )
    sensor_feeds.readings_load(spark, leak_inputs, warehouse.root)
    assert collect_sorted(
        spark.sql("SELECT night_min FROM night_flow WHERE is_alarm"), "night_min"
    ) == [16]

    updated_inputs = inputs_of(
        measure_points=[
            make_point(point_name="Renommé"),
            make_point("0002", is_active=False),
        ]
    )
    publish_views(
        warehouse, Inputs(spark, updated_inputs), ["point_catalog", "loss_share"]
    )
    for table in spark.catalog.listTables(pattern="mainsight_*"):
        spark.sql(f"DROP TABLE {table.name}")
    reopened = Warehouse(spark.newSession(), warehouse.root)
    files_before = list_table_files(warehouse.root)
    assert set(list_published_views(reopened)) - set(
        register_published_views(reopened)
    ) == {"loss_share"}
    assert all(reopened.spark.catalog.tableExists(name) for name in LEAK_VIEWS)
    assert collect_sorted(
        reopened.spark.sql("FROM leak_watchlist"), "point_name", "alarm_nights"
    ) == [("Renommé", 1)]
    assert list_table_files(warehouse.root) == files_before


def test_input_changes_propagate_to_reference_data_updated_from_spreadsheets(
    spark, inputs_of, warehouse
):
    def make_memberships(*groups: str) -> list:
        return [
            {"group_name": name, "coefficient": Decimal(1), "is_active": True}
            for name in groups
        ]

    cells = make_sheet(
        "points",
        [
            ["Id PMAC", "Point de mesure"],
            [1, "Feuille"],
            [2, "Feuille"],
            [3, "Feuille"],
        ],
    )
    initial_inputs = inputs_of(
        measure_points=[
            make_point(),
            make_point("0002", memberships=make_memberships("A", "B")),
        ],
        workbook_cells=cells,
    )
    reference_data.logger_points_merge(spark, initial_inputs, warehouse.root)
    reference_data.point_groups_merge(spark, initial_inputs, warehouse.root)

    updated_points = [
        make_point(point_name="Renommé", is_active=False),
        make_point("0002", is_active=None, memberships=make_memberships("B")),
    ]
    updated_inputs = inputs_of(measure_points=updated_points)
    expected = [
        ("0001", "Renommé", False, None),
        ("0002", "Feuille", None, ["B"]),
        ("0003", "Feuille", True, None),
    ]
    for _ in range(2):
        points_df = apply_reference_updates(
            warehouse, Inputs(spark, updated_inputs)
        ).measure_points
        assert (
            collect_sorted(
                points_df,
                "point_code",
                "point_name",
                "is_active",
                "memberships.group_name",
            )
            == expected
        )
        reference_data.logger_points_merge(spark, updated_inputs, warehouse.root)
