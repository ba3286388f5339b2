"""Tests that a large load shuffles readings for new days only once and stores the same data as a small load."""

from mainsight.operators.core import ranges
from mainsight.plans import sensor_loads
from mainsight.plans.runs import Run
from mainsight.sources.inputs import Inputs
from mainsight.storage.warehouse import Warehouse
from tests.building import make_point, make_reading
from tests.comparing import collect_rows
from tests.watching import spy_on_results


def test_only_existing_day_partitions_are_rebalanced(
    spark, inputs_of, tmp_path, monkeypatch
):
    initial_rows = [
        make_reading("2026-01-01 01:00", 1),
        make_reading("2026-01-01 02:00", 2),
        make_reading("2026-01-02 01:00", 3),
    ]
    overlapping_rows = [
        make_reading("2026-01-01 01:00", 4),
        make_reading("2026-01-03 01:00", 5),
        make_reading("2026-01-03 01:00", 6),
    ]
    new_rows = [make_reading("2026-01-04 01:00", 7)]
    batches = [
        Inputs(spark, inputs_of(sensor_readings=rows, measure_points=[make_point()]))
        for rows in (initial_rows, overlapping_rows, new_rows)
    ]

    def load_batches(warehouse: Warehouse) -> tuple:
        counts = [
            sensor_loads.load_readings(
                Run(warehouse, "readings"), batch.sensor_readings, batch.measure_points
            )
            for batch in (*batches, batches[0])
        ]
        return (
            counts,
            warehouse.table("readings").contents(),
            collect_rows(warehouse.read("readings")),
        )

    small_warehouse, large_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("small", "bulky")
    )
    expected = load_batches(small_warehouse)
    monkeypatch.setattr(ranges, "BULKY_BYTES", 0)
    rebalanced_dfs = spy_on_results(
        monkeypatch, large_warehouse.table("readings"), "_balanced"
    )
    assert load_batches(large_warehouse) == expected
    assert sorted(row.raw_value for df in rebalanced_dfs for row in df.collect()) == [
        2,
        4,
    ]
