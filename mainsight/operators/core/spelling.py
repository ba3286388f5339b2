"""Fuzzy matching by edit distance, computed in tiles without materializing candidate pairs.

A tile pairs a bounded block of spellings of one scope and length with a bounded block of names of similar length. Its
task traverses the spellings' shared prefixes and prunes a prefix as soon as no suffix can bring it within the allowed
distance of the name. Each tile returns only the top matches per name, which Spark then ranks.
"""

import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mainsight.operators.core.lookup import lookup
from mainsight.operators.core.selection import keep_first
from mainsight.session import materialize_as_table

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bound on the average number of code points per tile, for each side.
TILE_SIZES = {"name": 1 << 16, "spelling": 1 << 20}

_NAME = ["scope", "name"]
_SHELF = ["scope", "length"]
_TILE_KEY = [*_SHELF, "name_block", "spelling_block"]
_PREFIX_BATCH_SIZE = 1 << 15


def find_fuzzy_matches(
    names: DataFrame,
    spellings: DataFrame,
    count: int,
    max_distance: int,
    max_share: Fraction,
) -> DataFrame:
    """Return the `count` closest codes per `scope` and `name`, with `distance` and a 1-based `rank` (ties by `code`).

    `spellings` has one row per `scope`, `code` and `spelling`; each code is scored by its closest spelling. The
    distance is the Levenshtein distance over code points and may exceed neither `max_distance` nor `max_share` of the
    name's length. The search is exact; names without a match are omitted.
    """
    if not 0 < max_share < 1:
        raise ValueError("Only a share between 0 and 1 of a name may differ.")
    candidates = spellings.select("scope", "code", "spelling").distinct()
    # When several codes share a spelling, only the lowest `count` of them can rank through it.
    candidates = keep_first(candidates, ["scope", "spelling"], ["code"], count)
    length = F.length("name")
    max_edits = F.least(
        F.floor(length * max_share.numerator / max_share.denominator),
        F.lit(max_distance),
    ).cast("int")
    lengths = F.explode(F.sequence(length - max_edits, length + max_edits))
    probes = (
        names.select(*_NAME)
        .distinct()
        .select("*", max_edits.alias("allowed"), lengths.alias("length"))
    )
    tile_matches = _within(
        probes, candidates.withColumn("length", F.length("spelling")), count
    )
    rank = F.row_number().over(Window.partitionBy(*_NAME).orderBy("distance", "code"))
    best_matches = tile_matches.groupBy(*_NAME, "code").agg(
        F.min("distance").alias("distance")
    )
    return best_matches.withColumn("rank", rank).where(F.col("rank") <= count)


def _within(probes: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Return, for each tile and name, the `count` closest codes within the name's `allowed` distance."""
    sides = {
        "name": materialize_as_table(probes),
        "spelling": materialize_as_table(candidates),
    }
    name_blocks, spelling_blocks = (
        df.groupBy(_SHELF).agg(
            F.ceil(F.sum(F.col("length") + 1) / TILE_SIZES[side]).alias(
                f"{side}_blocks"
            )
        )
        for side, df in sides.items()
    )
    block_counts = materialize_as_table(name_blocks.join(spelling_blocks, _SHELF))
    extra_tiles = (
        block_counts.select(
            F.sum(F.col("name_blocks") * F.col("spelling_blocks") - 1)
        ).first()[0]
        or 0
    )
    num_partitions = probes.sparkSession.sparkContext.defaultParallelism + extra_tiles

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        blocks = lookup(
            sides[side], block_counts, _SHELF, "inner", spread_by=side
        ).select(
            *sides[side].columns,
            F.pmod(F.xxhash64(side), F.col(f"{side}_blocks")).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )
        return blocks.repartition(num_partitions, *_TILE_KEY)

    tiles = (
        assign_tiles("name", "spelling")
        .groupBy(_TILE_KEY)
        .cogroup(assign_tiles("spelling", "name").groupBy(_TILE_KEY))
    )
    template = sides["spelling"].select(
        "scope", F.col("spelling").alias("name"), "code", F.lit(0).alias("distance")
    )
    return tiles.applyInArrow(
        lambda names, spellings: _search_tile(names, spellings, count), template.schema
    )


def _search_tile(probes: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Find the `count` closest codes for each name in one tile.

    The search radius grows by one per pass and stops for a name once it has enough matches, which avoids enumerating
    every similar spelling.

    One half of a spelling contains at most half of the edits (Mihov and Schulz, 2004). The spellings are therefore
    searched forward and backward, with a tighter edit limit before the midpoint, where the prefixes branch most.
    """
    names = probes["name"].to_numpy()
    spellings = candidates["spelling"].to_pylist()
    code_ids = pd.factorize(
        np.array(candidates["code"].to_pylist(), object), sort=True
    )[0]
    forward_index = _PrefixIndex(spellings)
    backward_index = _PrefixIndex([text[::-1] for text in spellings])
    max_edits = probes["allowed"].to_numpy()
    min_edits = np.abs([len(name) - len(spellings[0]) for name in names])
    best = pd.DataFrame(columns=["name", "row", "distance", "member"], dtype="int64")
    for radius in range(max_edits.max() + 1):
        has_enough_matches = np.bincount(best["name"], minlength=len(names)) >= count
        pending = np.flatnonzero(
            ~has_enough_matches & (min_edits <= radius) & (radius <= max_edits)
        )
        for index, step, half_radius in (
            (forward_index, 1, radius // 2),
            (backward_index, -1, (radius - 1) // 2),
        ):
            for name_idx, row, distance in index.near(
                [text[::step] for text in names[pending]], radius, half_radius
            ):
                matches = pd.DataFrame(
                    {
                        "name": pending[name_idx],
                        "row": row,
                        "distance": distance,
                        "member": code_ids[row],
                    }
                )
                ordered = pd.concat([best, matches]).sort_values(["distance", "member"])
                best = (
                    ordered.drop_duplicates(["name", "member"])
                    .groupby("name")
                    .head(count)
                )
    result = probes.select(_NAME).take(best["name"].to_numpy())
    result = result.append_column(
        "code", candidates["code"].take(best["row"].to_numpy())
    )
    return result.append_column("distance", pa.array(best["distance"], pa.int32()))


class _PrefixIndex:
    """Array-backed trie over equal-length spellings, sorted so that each prefix covers a contiguous range of rows."""

    def __init__(self, spellings: list[str]):
        self.rows = np.array(sorted(range(len(spellings)), key=spellings.__getitem__))
        code_points = _encode_code_points(spellings).reshape(len(spellings), -1)[
            self.rows
        ]
        is_start = np.ones(code_points.shape, bool)
        is_start[1:, :-1] = np.logical_or.accumulate(
            code_points[1:, :-1] != code_points[:-1, :-1], axis=1
        )
        starts = [np.flatnonzero(column) for column in is_start.T]
        # Per depth: `letters` holds each prefix's last code point, and `branches` the child offsets of each parent.
        self.letters = [code_points[rows, depth] for depth, rows in enumerate(starts)]
        self.branches = [
            np.searchsorted(child_starts, np.append(parent_starts, len(code_points)))
            for parent_starts, child_starts in zip([0, *starts], starts, strict=False)
        ]

    def near(
        self, names: list[str], radius: int, half_radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (name indices, spelling indices, distances) for matches within `radius`.

        At most `half_radius` edits are allowed before the midpoint. Each (name, prefix) pair tracks only the band of
        `radius + 1` cells in its edit distance matrix that an alignment can pass through.
        """
        if not names or half_radius < 0:
            return
        max_depth = len(self.letters)
        diagonals = np.arange(radius + 1)[:, None]
        band_dtype = np.min_scalar_type(2 * (max_depth + 2 * radius + 1))
        band_width = radius + 1
        lengths = np.array([len(name) + 1 for name in names])
        band_start = -((radius - lengths + max_depth) // 2)
        positions = np.arange(max_depth + radius)[:, None] + band_start
        padded = _encode_code_points(names).take(
            np.cumsum(lengths) - lengths + positions, mode="clip"
        )
        padded[(positions < 0) | (positions >= lengths)] = -1

        # Lower bound on the cost of the rest of each name, letting every position match the code point of any spelling.
        remaining = lengths - max_depth - band_start - diagonals
        suffix_costs = [
            np.where(remaining >= 0, remaining, band_width).astype(band_dtype)
        ]
        for depth in reversed(range(max_depth)):
            differs = ~np.isin(
                padded[depth : depth + band_width], np.unique(self.letters[depth])
            )
            suffix_costs.append(
                _advance_distance_band(suffix_costs[-1][::-1], differs[::-1])[
                    ::-1
                ].copy()
            )
        suffix_costs.reverse()

        initial_band = np.where(
            band_start + diagonals >= 0, band_start + diagonals, band_width
        ).astype(band_dtype)
        stack = [(0, np.arange(len(names)), np.zeros(len(names), int), initial_band)]
        while stack:
            depth, name_idx, prefix_idx, band = stack.pop()
            first_child = self.branches[depth][prefix_idx]
            child_counts = self.branches[depth][prefix_idx + 1] - first_child
            if child_counts.sum() > _PREFIX_BATCH_SIZE and (mid := len(name_idx) // 2):
                stack += [
                    (depth, name_idx[part], prefix_idx[part], band[:, part])
                    for part in np.s_[:mid, mid:]
                ]
                continue
            name_idx, band = name_idx.repeat(child_counts), band.repeat(
                child_counts, axis=1
            )
            prefix_idx = (first_child - np.cumsum(child_counts) + child_counts).repeat(
                child_counts
            ) + np.arange(len(name_idx))
            band = _advance_distance_band(
                band,
                padded[depth : depth + band_width].take(name_idx, axis=1)
                != self.letters[depth][prefix_idx],
            )
            lower_bound = (band + suffix_costs[depth + 1].take(name_idx, axis=1)).min(
                axis=0
            )
            viable = np.flatnonzero(
                (lower_bound <= radius)
                & (depth >= (max_depth - 1) // 2 or band.min(axis=0) <= half_radius)
            )
            if len(viable) and depth + 1 == max_depth:
                yield name_idx[viable], self.rows[prefix_idx[viable]], lower_bound[
                    viable
                ].astype(int)
            elif len(viable):
                stack.append(
                    (
                        depth + 1,
                        name_idx[viable],
                        prefix_idx[viable],
                        band.take(viable, axis=1),
                    )
                )


def _encode_code_points(texts: list[str]) -> np.ndarray:
    """Concatenate the texts as code points. Each gets a NUL terminator, so none is empty and no distance changes."""
    return np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), "<i4")


def _advance_distance_band(band: np.ndarray, differs: np.ndarray) -> np.ndarray:
    """Advance a diagonal band of the edit distance matrix by one code point of the spelling."""
    next_band = band + differs
    np.minimum(next_band[:-1], band[1:] + 1, out=next_band[:-1])
    for diagonal in range(1, len(next_band)):
        np.minimum(
            next_band[diagonal], next_band[diagonal - 1] + 1, out=next_band[diagonal]
        )
    return next_band
