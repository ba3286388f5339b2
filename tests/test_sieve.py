"""Tests that the key prefilter has no false negatives and keeps most non-matching rows out of the shuffle."""

import pytest
from pyspark.sql import functions as F

from mainsight.operators.core.sieve import sieve
from mainsight.storage import tables
from tests.building import collect_sorted
from tests.watching import spy_on_results


@pytest.fixture
def stored(spark, without_broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    return spark.range(5000).select(
        F.nullif("id", F.lit(0)).alias("key"), F.col("id").alias("value")
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(stored):
    candidates, non_matches = (
        collect_sorted(df, "value")
        for df in sieve(stored, stored.filter("value % 10 = 0").select("key"))
    )
    assert set(range(0, 5000, 10)) <= set(candidates) and len(candidates) < 800
    assert sorted(candidates + non_matches) == list(range(5000))


def test_key_type_mismatch_causes_no_false_negatives(stored):
    candidates_df, _ = sieve(
        stored, stored.filter("value = 7").select(F.col("key").cast("int"))
    )
    assert 7 in collect_sorted(candidates_df, "value")


def test_upsert_above_broadcast_threshold_joins_only_candidate_rows(
    spark, stored, tmp_path, monkeypatch
):
    table = tables.Table(spark, str(tmp_path), ["key"])
    table.upsert(stored)
    prefilter_results = spy_on_results(monkeypatch, tables, "sieve")
    assert (
        table.upsert(
            stored.filter("value % 10 = 0").withColumn("value", F.col("value") + 9000)
        )
        == 500
    )
    assert sorted(collect_sorted(table.read(), "value")) == sorted(
        n if n % 10 else n + 9000 for n in range(5000)
    )
    assert len(prefilter_results) == 2 and all(
        candidates_df.count() < 800 for candidates_df, _ in prefilter_results
    )
