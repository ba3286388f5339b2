"""Sharding as vector bin packing, using the dot-product heuristic of Panigrahy et al. (2011).

Each group of identical texts has a demand vector of bytes, tokens and rows, as fractions of one shard's capacity. Among
the shards with room for its bytes, it goes to the one whose residual capacity has the highest dot product with it.

The heuristic is sequential, so groups are hash-partitioned into batches of bounded size (the `lot` column), and each
task packs one batch into an equal share of the residual capacity. Very large groups would overflow a batch's share,
so groups are placed in size tiers, largest first, and each tier corrects the imbalance left by the earlier ones.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.llm.distribution import skew_join
from mainsight.llm.expressions import pack_other_columns, unique_column_name, word_count
from mainsight.llm.tasks import ship_library
from mainsight.operators.core.frames import union_all
from mainsight.operators.core.sequences import with_group_row_number
from mainsight.session import materialize_as_table

DIMENSIONS = ("size", "n_tokens", "n_rows")
# Bytes take priority when the three dimensions cannot all be balanced, e.g. with many empty texts.
DIMENSION_WEIGHTS = (64.0, 1.0, 1.0)

_TIER_RATIO = 64
_GROUPS_PER_SHARD_AND_SWEEP = 32
_ROWS_PER_BLOCK, _LEAST_BLOCKS = 1_000_000, 64


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    tokens: Column | None = None,
    importance: tuple[float, float, float] = DIMENSION_WEIGHTS,
    groups_per_shard_and_lot: int = 512,
) -> DataFrame:
    """Return all columns except `text`, plus `size` (UTF-8 bytes plus 1), `n_tokens` and zero-based `shard` and `slot`.

    `tokens` is the token count per document and defaults to the word count. Identical texts are co-located in one
    shard, with null treated as empty. They are placed individually only if bytes could not be balanced otherwise,
    i.e. the group exceeds a shard's byte capacity but a single copy does not. Every row gets its own slot, even if
    its id is null or duplicated. With fewer groups than shards, some shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    ship_library(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    doc_stats = materialize_as_table(
        docs.select(
            # A hash collision is harmless: it only puts both texts in the same shard.
            F.xxhash64(text).alias("group"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.coalesce(
                word_count(text) if tokens is None else tokens.cast("long"), F.lit(0)
            ).alias("n_tokens"),
            F.lit(1).alias("n_rows"),
            pack_other_columns(docs, "text", "size", "n_tokens", "shard", "slot").alias(
                "row"
            ),
        )
    )
    totals = np.array(
        [total or 1 for total in doc_stats.agg(*_dimension_sums()).first()]
    )
    capacity = totals / n_shards
    n_rows = int(totals[-1])
    max_share = F.greatest(
        *(
            F.col(name) / float(limit)
            for name, limit in zip(DIMENSIONS, capacity, strict=True)
        )
    )

    groups = materialize_as_table(doc_stats.groupBy("group").agg(*_dimension_sums()))
    needs_split = (F.col("size") > float(capacity[0])) & (
        F.col("size") / F.col("n_rows") <= float(capacity[0])
    )
    # Safe to collect: fewer than `n_shards` groups can exceed the capacity.
    if oversized_groups := [row.group for row in groups.filter(needs_split).collect()]:
        salted_key = F.when(
            F.col("group").isin(oversized_groups), F.xxhash64("group", "row.doc_id")
        )
        doc_stats = doc_stats.withColumn("group", F.coalesce(salted_key, "group"))
        groups = materialize_as_table(
            doc_stats.groupBy("group").agg(*_dimension_sums())
        )

    size_in_avg_docs = F.greatest(max_share * (n_rows / n_shards), F.lit(1.0))
    tiered = groups.withColumn(
        "tier", F.floor(F.log(float(_TIER_RATIO), size_in_avg_docs))
    )
    group_shards = _place_tiers(
        tiered,
        capacity,
        n_shards,
        np.array(importance),
        groups_per_shard_and_lot * n_shards,
    )
    assigned = materialize_as_table(
        skew_join(doc_stats, group_shards, "group", spread_by="row.doc_id")
    )

    block = F.pmod(
        F.xxhash64("row.doc_id"),
        max(n_rows // n_shards // _ROWS_PER_BLOCK, _LEAST_BLOCKS),
    )
    numbered = with_group_row_number(
        assigned, "slot", group=["shard"], order=["row.doc_id", "group"], block=block
    )
    return numbered.select(
        "row.*", "size", "n_tokens", "shard", (F.col("slot") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, n_shards: int, folder: str) -> None:
    """Write each row of `docs` exactly once to a new folder, as Parquet partitioned by `shard` and sorted by `slot`."""
    join_key = unique_column_name(docs)
    keyed = docs.withColumn(
        join_key, F.struct("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    )
    texts = keyed.select(join_key, "text").dropDuplicates([join_key])
    assigned = assign_shards(keyed, n_shards).join(texts, join_key).drop(join_key)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def place_by_dot_product(
    demands: np.ndarray, residual: np.ndarray, importance: np.ndarray
) -> np.ndarray:
    """Greedily assign each demand to a shard in input order, breaking ties by lowest shard index.

    Only shards with room for the demand's bytes are candidates. If there are none, those with the most room are used.
    """
    residual = residual.copy()
    shards = np.empty(len(demands), np.int32)
    for i, (demand, weighted_demand) in enumerate(
        zip(demands, demands * importance, strict=True)
    ):
        is_candidate = residual[:, 0] >= min(demand[0], residual[:, 0].max())
        shards[i] = best_shard = np.where(
            is_candidate, residual @ weighted_demand, -np.inf
        ).argmax()
        residual[best_shard] -= demand
    return shards


def _dimension_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in DIMENSIONS]


def _place_tiers(
    groups: DataFrame,
    capacity: np.ndarray,
    n_shards: int,
    importance: np.ndarray,
    batch_size: int,
) -> DataFrame:
    """Return the `shard` of each `group`, placing one tier at a time. Only shard loads carry over between tiers."""
    residual = np.ones((n_shards, len(DIMENSIONS)))
    assignments = [groups.limit(0).select("group", F.lit(0).alias("shard"))]
    for tier, n_groups in sorted(
        groups.groupBy("tier").count().collect(), reverse=True
    ):
        n_batches = -(-n_groups // batch_size)
        place_batch = partial(
            _place_batch,
            capacity=capacity,
            residual=residual / n_batches,
            importance=importance,
        )
        assigned = materialize_as_table(
            groups.filter(F.col("tier") == tier)
            .select(
                F.pmod("group", F.lit(n_batches)).alias("lot"), "group", *DIMENSIONS
            )
            .groupBy("lot")
            .applyInArrow(
                lambda lot: place_batch(lot),
                "group long, size long, n_tokens long, n_rows long, shard int",
            )
        )
        for shard, *load in (
            assigned.groupBy("shard").agg(*_dimension_sums()).collect() if tier else []
        ):
            residual[shard] -= load / capacity
        assignments.append(assigned.select("group", "shard"))
    return union_all(assignments)


def _place_batch(
    lot: pa.Table, *, capacity: np.ndarray, residual: np.ndarray, importance: np.ndarray
) -> pa.Table:
    lot = lot.sort_by([("size", "descending"), ("group", "ascending")])
    demands = np.column_stack([lot[name].to_numpy() for name in DIMENSIONS]) / capacity
    order = _placement_order(np.sqrt(demands**2 @ importance), len(residual))
    # Rotate the shard order per batch so that tie-breaking does not favour any shard.
    shard_order = np.roll(
        np.arange(len(residual), dtype=np.int32), lot["lot"][0].as_py()
    )
    shards = shard_order[
        place_by_dot_product(demands[order], residual[shard_order], importance)
    ]
    return lot.take(order).drop_columns("lot").append_column("shard", pa.array(shards))


def _placement_order(weights: np.ndarray, n_shards: int) -> np.ndarray:
    """Return indices that put the heaviest groups first, then the rest in several sweeps of descending weight.

    Long texts balance the bytes and short texts balance the row counts. In a single sweep, each would undo the other.
    """
    descending = np.argsort(-weights, kind="stable")
    n_sweeps = -(-len(weights) // (_GROUPS_PER_SHARD_AND_SWEEP * n_shards))
    sweep_ids = np.where(
        weights[descending] > 3 * weights.mean(), 0, np.arange(len(weights)) % n_sweeps
    )
    return descending[np.argsort(sweep_ids, kind="stable")]
