"""Tests that a large upsert merges only rows for existing points and gives the same result as a small upsert."""

import pytest
from pyspark.sql import functions as F

from mainsight.storage import tables
from tests.comparing import collect_rows
from tests.watching import spy_on_results


@pytest.mark.parametrize("first_point, merged", [(-20, 0), (-19, 100), (0, 2000)])
def test_upsert_skips_join_for_new_points(
    spark, tmp_path, without_broadcast, monkeypatch, first_point, merged
):
    def make_df(point_offset: int, value: int):
        point = F.nullif(F.col("id") % 20 + point_offset, F.lit(0)).alias("point")
        day = F.date_add(
            F.lit("2026-01-01").cast("date"), (F.col("id") % 3).cast("int")
        ).alias("day")
        time = F.floor(F.col("id") / 20).alias("time")
        return spark.range(2000).select(point, time, day, F.lit(value).alias("value"))

    def run_upserts(broadcast_threshold: str) -> tuple:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        table = tables.Table(
            spark, str(tmp_path / broadcast_threshold), ["point", "time", "day"], "day"
        )
        table.upsert(make_df(0, 1))
        return (
            table.upsert(make_df(first_point, 2), newer_by=["value"]),
            table.contents(),
            collect_rows(table.read()),
        )

    expected = run_upserts("10m")
    checkpoints = spy_on_results(monkeypatch, tables, "materialize")
    assert run_upserts("2k") == expected
    assert checkpoints[-1].count() == merged
