"""Test the inverted multi-index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mainsight.llm import multi_index, queries
from mainsight.llm.multi_index import (
    Quantizer,
    build_index,
    search,
    tune_search_budget,
    select_valid_vectors,
    multi_sequence_traversal,
)
from tests.llm.corpora import with_conflicting_columns


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    def dot_product(left, right) -> float:
        return float(np.cumsum(np.multiply(left[: len(right)], right[: len(left)]))[-1])

    neighbours = []
    for query_id in sorted(query_ids):
        scored = sorted(
            (-dot_product(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbours


def recall(actual, ground_truth) -> float:
    return len(
        {(row[0], row[2], row[3]) for row in actual}
        & {(row[0], row[2], row[3]) for row in ground_truth}
    ) / len(ground_truth)


def test_traversal_visits_every_cell_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    quantizer = Quantizer(rng.normal(size=(7, 2)), rng.normal(size=(7, 3)))
    query = rng.normal(size=5)
    cell_scores = (quantizer.front @ query[:2])[:, None] + quantizer.back @ query[2:]
    distances = quantizer.distances(query)
    front_order, back_order = map(np.argsort, distances)
    cells = [
        7 * front_order[row] + back_order[column]
        for row, column in multi_sequence_traversal(*map(sorted, distances))
    ]
    assert cells == np.argsort(-cell_scores.ravel()).tolist()


def test_cell_selection_is_exact_for_small_budget_and_approximate_for_large_budget():
    rng = np.random.default_rng(0)
    quantizer = Quantizer(rng.normal(size=(200, 8)), rng.normal(size=(200, 8)))
    query = rng.normal(size=16)
    cells_by_distance = np.argsort(np.add.outer(*quantizer.distances(query)).ravel())
    small_budget_mask, large_budget_mask = (
        multi_index._QueryRouter(quantizer, np.ones(40_000, int), n).visited(query)
        for n in (500, 10_000)
    )
    assert set(np.flatnonzero(small_budget_mask)) == set(cells_by_distance[:500])
    assert (
        10_000 <= large_budget_mask.sum() < 10_100
        and large_budget_mask[cells_by_distance[:10_000]].mean() > 0.95
    )


def test_search_skips_empty_blocks(spark):
    vectors = dict.fromkeys(range(12), [1.0, 2.0])
    index = build_index(
        select_valid_vectors(make_embeddings_df(spark, vectors.items()))
    )
    result = search(index, index.entries, 20, n_entries=12, entries_per_block=1)
    assert sorted(map(tuple, result.collect())) == brute_force_knn(vectors, vectors, 20)


def test_exhaustive_search_is_exact_with_ties_skewed_cell_and_invalid_rows(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    vectors = {
        vec_id: (rng.normal(size=7) * rng.uniform(0.2, 3)).tolist()
        for vec_id in range(-50, 250)
    }
    vectors |= dict.fromkeys(range(300, 450), (3 * rng.normal(size=7)).tolist())
    vectors |= {
        vec_id: (2 * rng.normal(size=vec_id % 3 + 2)).tolist()
        for vec_id in range(500, 540)
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 7,
        [math.nan] * 7,
        [math.inf, *[1.0] * 6],
        [None, *[1.0] * 6],
    ]
    rows = [
        *vectors.items(),
        *zip(range(1000, 1060, 10), invalid_vectors, strict=True),
        (0, vectors[0]),
        (None, [9.0] * 7),
    ]
    valid_df = select_valid_vectors(
        with_conflicting_columns(make_embeddings_df(spark, rows))
    )
    index = build_index(valid_df, sample_size=200, entries_per_cell=8)
    assert index.cell_sizes.sum() == len(vectors)
    result = search(
        index,
        valid_df.filter(F.col("vec_id") % 10 == 0),
        5,
        n_entries=10**6,
        entries_per_block=40,
    )
    assert sorted(map(tuple, result.collect())) == brute_force_knn(
        vectors, [n for n in vectors if n % 10 == 0], 5
    )


def test_clustered_vectors_need_only_small_search_budget(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = {
        vec_id: (centres[vec_id % 40] + 0.2 * rng.normal(size=16)).tolist()
        for vec_id in range(2000)
    }
    index = build_index(
        select_valid_vectors(make_embeddings_df(spark, vectors.items())),
        entries_per_cell=2,
    )
    query_df = index.entries.filter(F.col("vec_id") % 21 == 0)
    budget = tune_search_budget(index, query_df, 10, n_trials=60)
    actual = search(
        index, query_df, 10, budget.n_entries, entries_per_block=256
    ).collect()
    assert budget.n_entries < 400 and budget.recall >= 0.95
    assert recall(actual, brute_force_knn(vectors, range(0, 2000, 21), 10)) >= 0.9


def test_handles_fewer_than_k_candidates(spark):
    for vectors in ({}, {1: [2.0]}, {1: [2.0], 2: [-1.0], 3: [4.0]}):
        index = build_index(
            select_valid_vectors(make_embeddings_df(spark, vectors.items()))
        )
        result = search(
            index,
            index.entries,
            20,
            tune_search_budget(index, index.entries, 20).n_entries,
        )
        assert sorted(map(tuple, result.collect())) == brute_force_knn(
            vectors, vectors, 20
        )


def test_recall_on_sample_embeddings(spark, medium_data):
    vectors = dict(
        queries.read_table(spark, medium_data, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    ground_truth = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = queries.nearest_neighbours(spark, medium_data).collect()
    assert len(actual) == len(ground_truth) and recall(actual, ground_truth) >= 0.9
