"""Test SuperMinHash signatures against the sequential algorithm, and near-duplicate groups against brute force."""

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa

from mainsight.llm import near_duplicates, queries, sql
from mainsight.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from mainsight.llm.superminhash import (
    EMPTY_SLOT,
    ShingleSets,
    draw_shuffle_step,
    compute_signatures,
)
from mainsight.llm.union_find import find_connected_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict, shingle_size: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def are_near_duplicates(left: set, right: set) -> bool:
        return bool(left) and 9 * len(left & right) >= 4 * (len(left) + len(right))

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    cluster_ids = reference_connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if are_near_duplicates(*map(shingle_sets.get, pair))
        ),
    )
    return sorted(
        (doc_id, len(shingles), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    )


def test_early_stopping_matches_full_shuffle_signature():
    shingle_sets = ShingleSets.of(
        pa.array(
            [
                "",
                "one",
                generate_prose(1, 6),
                generate_prose(2, 40),
                generate_prose(3, 400),
            ]
        ),
        2,
    )
    for elements, signature in zip(
        shingle_sets.each(), compute_signatures(shingle_sets, 24, seed=7), strict=True
    ):
        expected = [EMPTY_SLOT] * 24
        draws = [draw_shuffle_step(elements, rank, 24, 7) for rank in range(24)]
        for element in range(len(elements)):
            slots = list(range(24))
            for rank, (swap_indices, values) in enumerate(draws):
                slots[rank], slots[swap_indices[element]] = (
                    slots[swap_indices[element]],
                    slots[rank],
                )
                expected[slots[rank]] = min(expected[slots[rank]], values[element])
        assert signature.tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    shingle_sets = ShingleSets(
        np.concatenate([np.arange(0, 30), np.arange(10, 40)]), np.array([0, 30, 60])
    )
    estimates = [
        np.equal(*compute_signatures(shingle_sets, 128, seed)).mean()
        for seed in range(300)
    ]
    assert (
        abs(np.mean(estimates) - 0.5) < 0.01
        and np.var(estimates) < 0.7 * 0.5 * 0.5 / 128
    )


def test_connected_components_are_merged_across_tasks(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(-20, 20)] + [(500, n) for n in range(400, 480)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), names=["one", "other"])
    )
    for edges_per_task in (100, 1000):
        actual = dict(find_connected_components(edges_df, edges_per_task).collect())
        assert actual == {node: root for node, root in expected.items() if node != root}


def test_groups_match_brute_force(spark, without_broadcast):
    rng = random.Random(1)

    def make_variant(original: list[str], n_changes: int) -> str:
        changed_indices = {rng.randrange(len(original)) for _ in range(n_changes)}
        return " ".join(
            f"x{rng.random()}" if i in changed_indices else word
            for i, word in enumerate(original)
        )

    chain_words = generate_words(2, 500)
    numbered_words = [f"w{i}" for i in range(11)]
    texts = [make_variant(generate_words(0, 120), 1) for _ in range(300)]
    # Many pairs just above and below the threshold, a long transitive chain, and a pair with Jaccard similarity exactly 4/5.
    texts += [
        make_variant(generate_words(1, 100), rng.randint(2, 7)) for _ in range(150)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 400, 9)]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:9]),
        " ".join(numbered_words[3:]),
    ]
    texts += (
        [generate_prose(seed, 50) for seed in range(100, 150)]
        + [generate_prose(5, 70)] * 300
        + [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )
    texts += [
        "X",
        "É",
        "é",
        generate_prose(6, 60_000),
        generate_prose(6, 59_000).upper(),
    ]
    rng.shuffle(texts)
    docs = with_conflicting_columns(documents(spark, enumerate(texts, -100)))
    result = near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=2), shingles_per_block=30_000
    )
    assert sorted(map(tuple, result.collect())) == brute_force_clusters(
        dict(enumerate(texts, -100)), 2
    )


def test_finds_pairs_that_match_no_pivot(spark):
    # With single-slot bands, the shared passage puts most texts in one LSH bucket, where each has exactly one near duplicate.
    shared_passage = " ".join(generate_words(0, 200))
    texts = {
        2 * n + variant: f"{shared_passage} {generate_prose(n + 1, 40)} {variant}"
        for n in range(40)
        for variant in (0, 1)
    }
    config = SimilarityConfig(threshold=Fraction(4, 5), n_bands=3, band_slots=1)
    result = near_duplicate_groups(
        documents(spark, texts.items()), config, shingles_per_block=20_000
    )
    expected = brute_force_clusters(texts, 5)
    assert (
        sorted(map(tuple, result.collect())) == expected
        and sum(row[3] for row in expected) == 40
    )


def test_pages_sharing_only_boilerplate_are_not_paired(spark, monkeypatch):
    def make_page(page_id: int, n_unique_words: int) -> str:
        return " ".join(
            [
                *(f"t{i}" for i in range(204)),
                *(f"p{page_id}w{i}" for i in range(n_unique_words)),
            ]
        )

    texts = {page_id: make_page(page_id, 32) for page_id in range(400)}
    # Near duplicates of a few pages, and a pair at exactly 4/5 in which one page has too many unique words to match any other.
    texts |= {1000 + page_id: f"{make_page(page_id, 32)} more" for page_id in range(3)}
    texts |= {2000: make_page(2000, 30), 2001: make_page(2001, 20)}
    recorded_tiles = []
    original_tile_links = near_duplicates._tile_links

    def spy_tile_links(tiles, *args):
        recorded_tiles.extend(tiles.collect())
        return original_tile_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    result = near_duplicate_groups(
        documents(spark, texts.items()), shingles_per_block=30_000
    )
    expected = brute_force_clusters(texts, 5)
    assert sorted(map(tuple, result.collect())) == expected
    assert [doc_id for doc_id, *_, is_kept in expected if not is_kept] == [
        1000,
        1001,
        1002,
        2001,
    ]
    assert {row.low_block for row in recorded_tiles} == {0} and max(
        row.high_block for row in recorded_tiles
    ) > 3


def test_bucket_is_split_according_to_its_share_of_total_work(spark):
    def get_block_counts(
        n_small: int, shingles_per_block: int = near_duplicates.SHINGLES_PER_BLOCK
    ) -> dict:
        bucket_stats = {
            "crowded": (400, 300_000, 100_000),
            "long": (2, 9_000_000, 9_000_000),
            "small": (2, 1000, 1000),
        }
        bucket_names = ["crowded", *["small"] * n_small] if n_small else ["long"]
        fields = ("bucket", "n_members", "inner_weight", "outer_weight")
        table = pa.Table.from_pylist(
            [
                dict(zip(fields, (name, *bucket_stats[name]), strict=True))
                for name in bucket_names
            ]
        )
        block_counts_df = near_duplicates._with_block_counts(
            spark.createDataFrame(table), shingles_per_block
        ).distinct()
        return {
            row.bucket: (row.inner_blocks, row.outer_blocks)
            for row in block_counts_df.collect()
        }

    assert get_block_counts(n_small=10) == {"crowded": (4, 2), "small": (0, 1)}
    assert get_block_counts(n_small=5000) == {"crowded": (0, 1), "small": (0, 1)}
    assert get_block_counts(n_small=5000, shingles_per_block=100_000)["crowded"] == (
        3,
        1,
    )
    assert get_block_counts(n_small=0) == {"long": (2, 2)}


def test_candidate_prefilter_never_prunes_near_duplicate_pair():
    for size in (5, 50, 500, 50_000):
        original = [f"w{i}" for i in range(size)]
        texts = [
            original,
            original[size // 5 :],
            [f"x{word}" for word in original[:400]],
        ]
        shingle_sets = ShingleSets.of(pa.array(map(" ".join, texts)), 1)
        config = SimilarityConfig(shingle_words=1)
        tile = pa.table(
            {
                **near_duplicates._compute_verification_columns(shingle_sets, config),
                "n_shingles": shingle_sets.sizes,
                "aloof": [False] * 3,
            }
        )
        pairs = near_duplicates._iter_candidate_matches(tile, np.arange(3), config)
        assert [{member, *candidates} for member, candidates in pairs] == [{0, 1}]


def test_id_with_multiple_texts_is_never_marked_mutually_dissimilar(spark):
    shingle_sets = [
        (1, [*range(6), 10, 11]),
        (2, [*range(6), 20, 21]),
        (2, list(range(9))),
        (3, [*range(9), 30]),
    ]
    rows = [(doc_id, len(shingles), shingles) for doc_id, shingles in shingle_sets]
    members_df = spark.createDataFrame(rows, ["doc_id", "n_shingles", "shingles"])
    assert [
        row.doc_id
        for row in near_duplicates._find_mutually_dissimilar_members(
            members_df, SimilarityConfig()
        ).collect()
    ] == [1]


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    text = generate_prose(1, 200)
    rows = [
        (5, text),
        (5, text),
        (6, f"{text} more"),
        (7, generate_prose(2, 200)),
        (8, None),
        (9, None),
        (None, text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (10, "a b"), (11, "A\nB")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        5,
        7,
        8,
        9,
        10,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_groups_match_sql_on_sample_corpus(spark, small_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
    actual = sorted(
        map(tuple, queries.near_duplicate_groups(spark, small_data).collect())
    )
    assert actual == sorted(connection.sql(sql.NEAR_DUPLICATE_GROUPS).fetchall())
    assert not all(is_kept for *_, is_kept in actual)
