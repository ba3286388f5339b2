"""Tests that shards are balanced by bytes, tokens and rows, co-locate duplicate texts and number rows contiguously."""

import random
from collections import Counter, defaultdict

import numpy as np

from mainsight.llm.sharding import assign_shards, place_by_dot_product, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def generate_varied_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        f"{seed} {generate_prose(seed, int(rng.lognormvariate(3, 1)))}"
        for seed in range(count)
    ]


def compute_shard_skew(rows, n_shards: int) -> np.ndarray:
    """Return (max - min) / mean of the per-shard byte, token and row counts. Also assert that slots are contiguous."""
    loads = np.zeros((n_shards, 3))
    slots_by_shard = defaultdict(list)
    for row in rows:
        loads[row.shard] += (row.size, row.n_tokens, 1)
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return np.ptp(loads, axis=0) / loads.mean(axis=0)


def test_places_group_on_shard_whose_residual_capacity_best_matches_demand():
    residual = np.array([[0.9, 0.5, 0.1], [0.1, 0.5, 0.9]])
    demands = np.array(
        [[0.01, 0.01, 0.2], [0.2, 0.01, 0.01], [0.7, 0, 0], [0.01, 0, 0]]
    )
    assert place_by_dot_product(demands, residual, np.ones(3)).tolist() == [1, 0, 0, 1]


def test_shards_are_balanced_across_multiple_batches_and_tiers(
    spark, without_broadcast
):
    texts = [
        *generate_varied_texts(3000),
        *[generate_prose(1, 30)] * 150,
        *[generate_prose(2, 25)] * 3,
        generate_prose(3, 4000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    rows = assign_shards(docs, 4, groups_per_shard_and_lot=256).collect()
    assert [row.size for row in sorted(rows)] == [
        len((text or "").encode()) + 1 for text in texts
    ]
    assert len({(texts[row.doc_id] or "", row.shard) for row in rows}) == len(
        {text or "" for text in texts}
    )
    assert (compute_shard_skew(rows, 4) < [0.01, 0.03, 0.1]).all()
    assert rows[0].group == rows[0].row == "theirs"
    repartitioned_df = assign_shards(
        docs.repartition(7), 4, groups_per_shard_and_lot=256
    )
    assert sorted(repartitioned_df.collect()) == sorted(rows)


def test_duplicates_are_split_only_if_they_exceed_shard_byte_size(spark):
    texts = [*generate_varied_texts(1000), *[generate_prose(1, 40)] * 500]
    rows = assign_shards(documents(spark, enumerate(texts)), 8).collect()
    assert (
        len(rows) == 1500 and (compute_shard_skew(rows, 8) < [0.02, 0.05, 0.05]).all()
    )

    texts += [None] * 500 + ["Page not found"] * 400
    rows = sorted(assign_shards(documents(spark, enumerate(texts)), 8).collect())
    assert [
        len({row.shard for row in rows[start : start + 500]})
        for start in (1000, 1500, 2000)
    ] == [8, 1, 1]
    assert len(rows) == 2400 and compute_shard_skew(rows, 8)[0] < 0.02


def test_handles_small_duplicate_and_empty_inputs(spark):
    rows = assign_shards(
        documents(spark, [(1, "a"), (1, "a"), (2, "a"), (None, "b")]), 8
    ).collect()
    assert (
        len({(row.shard, row.slot) for row in rows}) == 4
        and len({row.shard for row in rows}) == 2
    )
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = documents(
        spark,
        [
            *enumerate(generate_varied_texts(40)),
            (None, "no id"),
            (1, None),
            (1, ""),
            (1, ""),
        ],
    )
    write_shards(docs, 2, str(tmp_path / "shards"))
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(written_df.select(*docs.columns).collect()) == Counter(
        docs.collect()
    )
