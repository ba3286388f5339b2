"""Dashboard views that reports query by name in SQL.

Publishing records a view's name in the warehouse and stores the point, unit and code lists alongside the fact tables.
After that, `register_published_views` can register the view in any session, given only the warehouse path.

Views read tables through the catalog, so they reflect later loads in the same session; loads from other sessions appear
once the views are registered again. The work queues and the views that number their rows (`batch_listing` and
`rejection_history`) materialize an intermediate result when registered, so they must be registered again after any load.
"""

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.operators import balance, billing, lists, meters
from mainsight.operators.entries import batches, history, progress
from mainsight.operators.entries.tables import EntryTables
from mainsight.operators.figures import dimensions
from mainsight.operators.figures import reports as figure_reports
from mainsight.operators.sensors import counters, faults, flow, leaks, series, status
from mainsight.plans.entry_state import read_stored_entries
from mainsight.plans.reference_data import INPUT_LISTS, store_lists
from mainsight.session import together
from mainsight.sources.inputs import Inputs
from mainsight.storage.tables import TableNotFoundError
from mainsight.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def _live_table_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables.warehouse.live(name))


class ViewTables:
    """Lazily opened warehouse tables that the views read. If given, `lists` overrides the stored reference lists."""

    readings, measure_points = _live_table_property("readings"), _live_table_property(
        "measure_points"
    )
    customers, consumption, anomalies = (
        _live_table_property("customers"),
        _live_table_property("consumption"),
        _live_table_property("anomalies"),
    )
    balance, service_units, code_lists = (
        _live_table_property("balance"),
        _live_table_property("service_units"),
        _live_table_property("code_lists"),
    )

    def __init__(self, warehouse: Warehouse, today: date, lists: Inputs | None = None):
        self.warehouse, self.today = warehouse, today
        for name in INPUT_LISTS if lists else ():
            setattr(self, name, getattr(lists, name))

    @cached_property
    def entries(self) -> EntryTables:
        return read_stored_entries(self.warehouse, is_live=True)


View = Callable[[ViewTables], DataFrame]


def _make_view(report_fn: Callable[..., DataFrame], *attr_names: str) -> View:
    return lambda tables: report_fn(*(getattr(tables, name) for name in attr_names))


def _make_readings_view(report_fn: Callable[..., DataFrame]) -> View:
    return _make_view(report_fn, "readings", "measure_points")


def _make_entries_view(
    report_fn: Callable[..., DataFrame], *extra_attr_names: str
) -> View:
    return _make_view(
        report_fn, "entries", "service_units", "code_lists", *extra_attr_names
    )


def _indicator_report(tables: ViewTables) -> DataFrame:
    centres = lists.get_centres_by_code(tables.service_units)
    provinces = lists.get_provinces(tables.code_lists)
    types = dimensions.build_indicator_type_dimension(tables.code_lists)
    return figure_reports.indicator_report(
        tables.warehouse.live("indicators"), centres, provinces, types
    )


def _complaint_report(tables: ViewTables) -> DataFrame:
    custom_types = tables.warehouse.table("complaint_types")
    types = dimensions.get_known_complaint_types(
        tables.code_lists, custom_types.live() if custom_types.exists() else None
    )
    centres = lists.get_centres_by_code(tables.service_units)
    return figure_reports.complaint_report(
        tables.warehouse.live("complaints"), centres, types
    )


def _leak_watchlist(tables: ViewTables) -> DataFrame:
    source_views = (
        "night_flow",
        "min_flow_trend",
        "flatline_periods",
        "flow_counter_agreement",
    )
    return leaks.watchlist(
        tables.measure_points, *(VIEWS[name](tables) for name in source_views)
    )


def _zone_meter_renewal(tables: ViewTables) -> DataFrame:
    return meters.zone_meter_renewal(
        tables.consumption, tables.warehouse.live("meter_history"), tables.service_units
    )


REPORT_VIEWS: dict[str, View] = {
    "point_catalog": _make_view(status.point_catalog, "measure_points"),
    "reading_series": _make_readings_view(series.reading_series),
    "daily_min_flow": _make_readings_view(flow.daily_min_flow),
    "daily_volume": _make_readings_view(counters.daily_volume),
    "regulator_pressures": _make_readings_view(series.regulator_pressures),
    "monthly_counter_volume": _make_readings_view(counters.monthly_counter_volume),
    "group_totals": _make_readings_view(series.group_totals),
    "pseudo_efficiency": _make_readings_view(flow.pseudo_efficiency),
    "zone_consumption": _make_view(
        billing.zone_consumption, "consumption", "customers", "service_units"
    ),
    "zone_anomalies": _make_view(billing.zone_anomalies, "anomalies", "service_units"),
    "zone_meter_age": _make_view(
        billing.zone_meter_age, "consumption", "customers", "service_units"
    ),
    "customer_main_zone": _make_view(
        billing.customer_main_zone, "customers", "service_units"
    ),
    "monthly_efficiency": _make_view(
        balance.monthly_efficiency, "balance", "service_units"
    ),
    "efficiency_trend": _make_view(
        balance.efficiency_trend, "balance", "service_units"
    ),
    "loss_share": _make_view(balance.loss_share, "balance", "service_units"),
    "indicator_report": _indicator_report,
    "complaint_report": _complaint_report,
}
LEAK_VIEWS: dict[str, View] = {
    "night_flow": _make_readings_view(flow.night_flow),
    "min_flow_trend": lambda tables: flow.min_flow_trend(
        VIEWS["daily_min_flow"](tables)
    ),
    "flatline_periods": _make_readings_view(faults.flatline_periods),
    "flow_counter_agreement": _make_readings_view(faults.flow_counter_agreement),
    "leak_watchlist": _leak_watchlist,
}
# Views for dashboard filters and drill-downs.
DETAIL_VIEWS: dict[str, View] = {
    "zone_catalog": _make_view(lists.zone_catalog, "service_units"),
    "sector_catalog": _make_view(lists.sector_catalog, "service_units"),
    "user_catalog": _make_view(lists.users, "code_lists"),
    "calendar": lambda tables: tables.warehouse.live("calendar"),
    "point_status": lambda tables: tables.warehouse.live("point_status"),
    "counter_readings": _make_readings_view(counters.counter_readings),
    "regulator_readings": _make_readings_view(series.regulator_readings),
    "regulator_side_alignment": _make_readings_view(series.regulator_side_alignment),
    "zone_meter_renewal": _zone_meter_renewal,
    "regional_completeness": _make_entries_view(progress.regional_completeness),
}
WORKFLOW_VIEWS: dict[str, View] = {
    "batch_status": _make_view(batches.batch_status, "entries"),
    "work_queues": _make_entries_view(batches.work_queues),
    "batch_listing": _make_entries_view(batches.batch_listing),
    "status_kpis": _make_entries_view(progress.status_kpis),
    "province_status": _make_entries_view(progress.province_status),
    "activity_timeline": _make_entries_view(progress.activity_timeline),
    "province_activity": _make_entries_view(progress.province_activity, "today"),
    "entry_lines_flat": _make_entries_view(history.entry_lines_flat),
    "free_text_complaints": _make_entries_view(history.free_text_complaints),
    "correction_history": _make_view(
        history.correction_history, "entries", "code_lists"
    ),
    "correction_sessions": _make_view(
        history.correction_sessions, "entries", "code_lists"
    ),
    "rejection_history": _make_view(history.rejection_history, "entries", "code_lists"),
}
VIEWS = REPORT_VIEWS | LEAK_VIEWS | DETAIL_VIEWS | WORKFLOW_VIEWS


def publish_views(
    warehouse: Warehouse, inputs: Inputs, names: Collection[str] = tuple(VIEWS)
) -> None:
    """Add the named views to the published set, and refresh the stored reference lists from `inputs`."""
    if unknown := set(names) - VIEWS.keys():
        raise ValueError(f"Unknown views: {', '.join(sorted(unknown))}")
    store_lists(warehouse, inputs)
    if not (published := set(list_published_views(warehouse))).issuperset(names):
        view_name_col = F.explode(F.lit(sorted(published.union(names)))).alias(
            "view_name"
        )
        warehouse.table("views").replace(
            warehouse.spark.range(1, numPartitions=1).select(view_name_col)
        )


def list_published_views(warehouse: Warehouse) -> list[str]:
    """Return the sorted names of the views published in the warehouse."""
    published = warehouse.read_if_stored("views")
    return (
        []
        if published is None
        else sorted(name for (name,) in published.collect() if name in VIEWS)
    )


def register_published_views(
    warehouse: Warehouse,
    names: Collection[str] = tuple(VIEWS),
    today: date | None = None,
) -> dict[str, DataFrame]:
    """Register the published views among `names` as temp views in this session, without writing to the warehouse."""
    selected_names = [name for name in list_published_views(warehouse) if name in names]
    return create_temp_views(
        ViewTables(warehouse, today or date.today()), selected_names
    )


def create_temp_views(
    tables: ViewTables, names: Collection[str]
) -> dict[str, DataFrame]:
    """Create or replace the named temp views, skipping any whose source tables do not exist yet."""

    def create_view(name: str) -> DataFrame | None:
        try:
            VIEWS[name](tables).createOrReplaceTempView(name)
        except TableNotFoundError as error:
            log.warning("The view %s is left out: %s", name, error)
            return None
        return spark.table(name)

    spark = tables.warehouse.spark
    views = zip(
        names,
        together(spark, *(partial(create_view, name) for name in names)),
        strict=True,
    )
    return {name: df for name, df in views if df is not None}
