"""Test the core operators against brute force on skewed data, where a third of the rows share one key."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from mainsight.operators.core.components import connected_components
from mainsight.operators.core.lookup import flag_known_keys, lookup, lookup_few
from mainsight.operators.core.merge import insert_missing, merge_rows, update_rows
from mainsight.operators.core.quantiles import compute_exact_quantiles
from mainsight.operators.core.sequences import (
    assign_balanced_blocks,
    assign_surrogate_keys,
    with_group_row_number,
    with_previous_value,
    with_global_row_number,
    with_preceding_sum,
)
from tests.building import collect_sorted
from tests.comparing import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = random.Random(7)
    group_keys = ["hot"] * 5 + [None, *"abcdefghi"]
    return [
        (rng.choice(group_keys), step, rng.choice([None, *range(9)]))
        for step in rng.sample(range(5000), 600)
    ]


@pytest.fixture(scope="module")
def rows(spark, records):
    return spark.createDataFrame(records, "name string, step int, amount int").cache()


def group_records(records) -> list[list[tuple]]:
    groups = defaultdict(list)
    for record in sorted(records, key=lambda record: record[1]):
        groups[record[0]].append(record)
    return list(groups.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("look_up", [lookup, lookup_few])
def test_salted_lookup_matches_plain_join(spark, rows, without_broadcast, look_up, how):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('a', 3), ('z', 4), (NULL, 5)"
    ).toDF("name", "extra")
    joined_df = look_up(rows, lookup_df, "name", how, spread_by="step")
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert collect_rows(joined_df) == collect_rows(rows.join(lookup_df, "name", how))


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_flags_known_keys_regardless_of_broadcast_threshold(
    spark, rows, without_broadcast, limit
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    lookup_df = spark.sql("VALUES ('hot'), ('a'), ('z'), (NULL)").toDF("name")
    flagged = collect_sorted(
        flag_known_keys(rows, lookup_df, "name", "is_known", spread_by="step"),
        "name",
        "is_known",
    )
    assert flagged == [
        (name, name in ("hot", "a")) for name in collect_sorted(rows, "name")
    ]


def test_previous_value_spans_blocks_and_ignores_nulls(rows, records):
    expected = []
    for group in group_records(records):
        forward_filled = accumulate(
            (amount for *_, amount in group), lambda acc, x: acc if x is None else x
        )
        expected += [
            (*record, previous)
            for record, previous in zip(group, [None, *forward_filled], strict=False)
        ]
    block = F.floor(F.col("step") / 200)
    assert_same_rows(
        collect_rows(
            with_previous_value(
                rows,
                "previous",
                F.col("amount"),
                group=["name"],
                order="step",
                block=block,
            )
        ),
        expected,
    )


def test_running_totals_span_sampled_blocks(rows, records):
    expected = []
    for group in group_records(records):
        totals = accumulate((amount or 0 for *_, amount in group), initial=0)
        expected += [
            (*record, total) for record, total in zip(group, totals, strict=False)
        ]
    blocks_df = assign_balanced_blocks(rows, "block", ["name", "step"])
    totals = with_preceding_sum(
        blocks_df,
        "sum",
        F.col("amount"),
        group=["name"],
        order=["step"],
        block=F.col("block"),
    )
    assert len(set(collect_sorted(blocks_df.filter("name = 'hot'"), "block"))) > 1
    assert_same_rows(collect_rows(totals.drop("block")), expected)


def test_group_row_numbers_support_descending_order(rows, records):
    expected = [
        (*record, row_number)
        for group in group_records(records)
        for row_number, record in enumerate(group[::-1], start=1)
    ]
    assert_same_rows(
        collect_rows(
            with_group_row_number(rows, "place", group=["name"], order=[F.desc("step")])
        ),
        expected,
    )


def test_global_row_numbers_are_contiguous_across_ranges(rows, records):
    expected = [
        (step, row_number)
        for row_number, step in enumerate(
            sorted(record[1] for record in records), start=10
        )
    ]
    assert_same_rows(
        collect_sorted(
            with_global_row_number(rows, "number", order=["step"], start=10),
            "step",
            "number",
        ),
        expected,
    )


def test_row_numbers_are_stable_after_executor_loss(spark, records):
    df = spark.createDataFrame(records, "name string, step int, amount int")
    numbered_df = with_global_row_number(
        with_group_row_number(df, "place", group=["name"], order=["step"]),
        "number",
        order=["step"],
    )
    before = collect_rows(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_rows(numbered_df.select("*")) == before


def test_surrogate_keys_continue_from_existing_ids_without_gaps(spark):
    names_df = spark.sql("VALUES ('b'), ('c'), ('a')").toDF("name")
    assert collect_rows(
        assign_surrogate_keys(names_df, "id", order=["name"], taken=spark.range(8))
    ) == [("a", 8), ("b", 9), ("c", 10)]
    assert collect_sorted(
        assign_surrogate_keys(names_df, "id", order=["name"], taken=spark.range(0)),
        "id",
    ) == [1, 2, 3]


def test_quantiles_are_exact(rows, records):
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "high": 1.0}
    values_df = rows.dropna().withColumn(
        "value", F.col("amount") * F.pmod("step", F.lit(7)) / 3
    )
    expected = []
    for group in group_records(record for record in records if None not in record):
        group_values = [amount * (step % 7) / 3 for _, step, amount in group]
        expected.append(
            (
                group[0][0],
                *np.quantile(group_values, list(probabilities.values())).tolist(),
            )
        )
    assert_same_rows(
        collect_rows(
            compute_exact_quantiles(values_df, ["name"], "value", probabilities)
        ),
        expected,
    )


def test_connected_components_on_shuffled_chain_star_and_cycle(spark):
    chain = pairwise(random.Random(3).sample(range(200), 200))
    star = ((399, leaf) for leaf in range(300, 399))
    edges = [*chain, *star, *pairwise([500, 501, 502, 500]), (600, 600)]
    expected = [
        (node, nodes[0])
        for nodes in (range(200), range(300, 400), range(500, 503))
        for node in nodes[1:]
    ]
    assert_same_rows(
        collect_rows(
            connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b")
        ),
        expected,
    )


def test_merge_overwrites_with_nulls_and_preserves_insert_only_and_omitted_columns(
    spark,
):
    target_df = spark.sql(
        "VALUES ('a', 1, 'first', 'x'), (NULL, 2, 'first', 'y'), ('k', 3, 'first', 'z')"
    )
    source_df = spark.sql(
        "VALUES ('a', NULL, 'second'), (NULL, 5, 'second'), ('n', 6, 'second')"
    )
    columns = ["key", "value", "source", "note"]
    assert_same_rows(
        collect_rows(
            merge_rows(
                target_df.toDF(*columns),
                source_df.toDF(*columns[:3]),
                ["key"],
                insert_only=["source"],
            )
        ),
        [
            ("a", None, "first", "x", "updated"),
            (None, 5, "first", "y", "updated"),
            ("k", 3, "first", "z", "kept"),
            ("n", 6, "second", None, "inserted"),
        ],
    )


def test_merge_ignores_stale_updates(spark):
    target_df = spark.sql(
        "VALUES ('a', 5, 'old'), ('b', 5, 'old'), ('c', 5, 'old')"
    ).toDF("key", "sent", "value")
    source_df = spark.sql(
        "VALUES ('a', 4, 'new'), ('b', 5, 'new'), ('c', 6, 'new')"
    ).toDF("key", "sent", "value")
    merged_df = merge_rows(target_df, source_df, ["key"], newer_by=["sent"])
    assert collect_sorted(merged_df, "key", "value") == [
        ("a", "old"),
        ("b", "new"),
        ("c", "new"),
    ]


def test_update_ignores_new_keys_and_insert_ignores_existing_keys(spark):
    target_df = spark.sql("VALUES ('a', 1), ('b', 2)").toDF("key", "value")
    source_df = spark.sql("VALUES ('b', NULL), ('c', 3)").toDF("key", "value")
    assert collect_rows(update_rows(target_df, source_df, ["key"])) == [
        ("a", 1),
        ("b", None),
    ]
    assert collect_rows(insert_missing(target_df, source_df, ["key"])) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]
