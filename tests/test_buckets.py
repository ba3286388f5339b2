"""Tests that upserts and joins on bucketed tables do not shuffle the stored rows."""

import pytest
from pyspark.sql import functions as F

from mainsight.operators import billing
from mainsight.queries.billing import billing_load
from mainsight.sources.inputs import Inputs
from mainsight.storage.buckets import BucketedTable
from mainsight.storage.warehouse import BUCKETS_SETTING, Warehouse
from tests.building import make_area, make_export_row, collect_sorted, make_unit
from tests.watching import (
    get_physical_plan,
    spy_on_results,
    get_shuffle_keys,
    list_table_files,
)

UNITS = [make_unit(1, "zone", "NORD"), make_area(2, "10_100", NORD="1")]


@pytest.fixture
def four_buckets(spark):
    spark.conf.set(BUCKETS_SETTING, "4")
    yield
    spark.conf.unset(BUCKETS_SETTING)


def test_single_customer_update_rewrites_one_bucket_and_facts_join_without_shuffle(
    spark, inputs_of, warehouse, four_buckets, request
):
    export_rows = [
        make_export_row(f"c{n}", "2026-01-20", billed_volume="2", customer_name="Avant")
        for n in range(40)
    ]
    billing_load(
        spark,
        inputs_of(billing_export=export_rows, service_units=UNITS),
        warehouse.root,
    )
    files_before = list_table_files(warehouse.root, "customers")
    updated_row = make_export_row(
        "c7", "2026-01-20", billed_volume="5", customer_name="Après", category="G"
    )
    billing_load(
        spark,
        data_dir := inputs_of(billing_export=[updated_row], service_units=UNITS),
        warehouse.root,
    )
    assert (
        len(files_before) == 4
        and len(list_table_files(warehouse.root, "customers") - files_before) == 1
    )
    assert len(list_table_files(warehouse.root, "consumption")) == 5
    assert collect_sorted(
        warehouse.read("customers").filter("customer_name = 'Après'"), "contract_no"
    ) == ["c7"]

    request.getfixturevalue("without_broadcast")
    consumption_df = warehouse.live("consumption")
    customers_df = warehouse.live("customers")
    joined_df = consumption_df.join(customers_df, "contract_no")
    assert joined_df.count() == 40 and "Exchange" not in get_physical_plan(joined_df)
    report_df = billing.zone_consumption(
        consumption_df, customers_df, Inputs(spark, data_dir).service_units
    )
    assert "contract_no" not in get_shuffle_keys(report_df)
    assert collect_sorted(
        report_df, "customers", "large_customers", "billed_volume"
    ) == [(40, 1, 83)]


def test_upsert_too_large_to_broadcast_shuffles_only_incoming_batch(
    spark, tmp_path, without_broadcast, monkeypatch
):
    table = BucketedTable(
        spark, str(tmp_path / "it's a table"), ["name", "day", "zone"], "day", pieces=3
    )

    def make_batch(n_rows: int, value: int | None):
        day = F.when(
            F.col("id") % 3 > 0, F.date_from_unix_date(F.col("id").cast("int") % 3)
        )
        columns = {
            "name": F.col("id") % 50,
            "day": day,
            "zone": F.nullif(F.col("id") % 7, F.lit(0)),
        }
        return spark.range(n_rows).withColumns(
            columns | {"value": F.lit(value).cast("int")}
        )

    assert table.upsert(make_batch(300, 1)) == 300
    live_df = table.live()
    rewritten_dfs = spy_on_results(monkeypatch, table, "_rewritten")
    assert table.upsert(make_batch(320, None).filter("id >= 200")) == 120
    assert collect_sorted(live_df.groupBy("value").count(), "value", "count") == [
        (1, 200),
        (None, 120),
    ]
    assert get_shuffle_keys(rewritten_dfs[0]).count(
        "name"
    ) == 1 and "Bucketed: true" in get_physical_plan(rewritten_dfs[0])
    assert len(table.read().inputFiles()) == 9
    assert live_df.filter("name = 7").count() == 7


def test_new_table_inherits_bucket_count_from_existing_tables(
    spark, warehouse, four_buckets
):
    warehouse.table("customers").replace(spark.sql("SELECT 'c' AS contract_no"))
    spark.conf.set(BUCKETS_SETTING, "64")
    assert Warehouse(spark, warehouse.root).table("consumption").contents().pieces == 4
