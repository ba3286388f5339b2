"""Test the scan, interval and nearest-time joins, and fuzzy matching against brute force on synthetic data."""

import random
from datetime import date
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mainsight.operators.core import spelling
from tests.building import collect_sorted
from tests.comparing import assert_same_rows
from tests.watching import compares_all_pairs, spy_on_results, get_shuffle_keys


def make_df(spark, rows, *columns: str):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row, strict=True)) for row in rows])
    )


def cast_to_timestamp_ntz(df, column: str):
    return df.withColumn(column, F.col(column).cast("timestamp_ntz"))


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    "max_distance, max_share", [(5, Fraction(1, 3)), (3, Fraction(2, 3))]
)
def test_fuzzy_matches_equal_brute_force(spark, monkeypatch, max_distance, max_share):
    rng = random.Random(4)

    def add_typos(word: str) -> str:
        for _ in range(rng.randrange(7)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", "a", "ß", "😀"])
                + word[pos + rng.randrange(2) :]
            )
        return word

    base_words = [
        "".join(rng.choices("abc 12", k=rng.randrange(2, 22))) for _ in range(30)
    ]
    members = [
        (rng.choice("st"), f"M{rng.randrange(90)}", add_typos(rng.choice(base_words)))
        for _ in range(200)
    ]
    names = {(rng.choice("stu"), add_typos(rng.choice(base_words))) for _ in range(150)}
    expected = []
    for scope, name in names:
        candidates = sorted(
            (edit_distance(name, alias), code)
            for member_scope, code, alias in members
            if member_scope == scope
        )
        min_distances = {
            code: distance
            for distance, code in reversed(candidates)
            if distance <= min(max_distance, len(name) * max_share)
        }
        ranked = sorted(min_distances.items(), key=lambda member: member[::-1])[:3]
        expected += [
            (scope, name, *member, rank) for rank, member in enumerate(ranked, 1)
        ]
    assert {row[3] for row in expected} == set(range(max_distance + 1))

    candidate_dfs = spy_on_results(monkeypatch, spelling, "_within")
    input_dfs = make_df(spark, names, "scope", "name"), make_df(
        spark, members, "scope", "code", "spelling"
    )
    matches_df = spelling.find_fuzzy_matches(*input_dfs, 3, max_distance, max_share)
    assert_same_rows(
        collect_sorted(matches_df, "scope", "name", "code", "distance", "rank"),
        expected,
    )
    assert not any(map(compares_all_pairs, candidate_dfs))


def test_similar_names_are_pruned_to_top_matches_per_tile(spark, monkeypatch):
    rng = random.Random(5)
    words = sorted(
        {"quartier " + "".join(rng.choices("abcd", k=7)) for _ in range(330)}
    )
    rng.shuffle(words)
    names = words[:30]
    members = [("s", f"M{i}", word) for i, word in enumerate(words[25:])]
    expected = []
    for name in names:
        nearest = sorted(
            (edit_distance(name, word), code) for _, code, word in members
        )[:3]
        expected += [
            (name, code, distance, rank)
            for rank, (distance, code) in enumerate(nearest, 1)
        ]

    # Split each side of the join into three blocks.
    monkeypatch.setattr(spelling, "TILE_SIZES", {"name": 200, "spelling": 2000})
    candidate_dfs = spy_on_results(monkeypatch, spelling, "_within")
    names_df = make_df(spark, [("s", name) for name in names], "scope", "name")
    matches_df = spelling.find_fuzzy_matches(
        names_df,
        make_df(spark, members, "scope", "code", "spelling"),
        3,
        5,
        Fraction(1, 3),
    )
    assert_same_rows(
        collect_sorted(matches_df, "name", "code", "distance", "rank"), expected
    )
    assert len(candidate_dfs) == 1 and len(expected) < candidate_dfs[
        0
    ].count() <= 3 * len(expected)
    assert all(
        "name_block, spelling_block" in keys
        for keys in get_shuffle_keys(candidate_dfs[0])
    )
