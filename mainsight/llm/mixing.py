"""Mix sources to target weights using capped water-filling.

The mix is planned from document sizes alone. The plan has one row per source, and each document's repetition count is
derived from the plan and a hash of its id, so texts are never shuffled unless the plan is too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.llm.expressions import pack_other_columns, unique_column_name, word_count
from mainsight.operators.core.lookup import lookup
from mainsight.operators.core.sequences import (
    with_global_row_number,
    with_preceding_sum,
)
from mainsight.session import materialize_as_table

# The leading bits of a document's sampling hash select its block, which splits a skewed source 4,096 ways.
_BLOCK_BITS = 12


def measure(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` in words, materialized so texts are read once. A null text has size 0."""
    return materialize_as_table(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Return the total `source_size` per `source`. Null is treated as a separate source."""
    return sizes.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add `weight` by assigning `weights` round-robin to the sources, sorted by code point with null last."""
    keyed = materialize_as_table(sources.withColumn("key", _source_key("source")))
    ranked = with_global_row_number(keyed, "rank", order=["key"], start=0)
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def water_fill(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add `target` by allocating `volume` times the total `source_size` across sources in proportion to `weight`.

    Each target is capped at `max_epochs` times its source's size. The excess from capped sources is redistributed to
    the others until none exceeds its cap. If all sources are capped, the mix is smaller than requested. Sources with
    a null or non-positive weight get a target of 0.
    """
    sources = materialize_as_table(sources)
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        total_size, capped_size, uncapped_weight = sources.select(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (volume * total_size - capped_size) / uncapped_weight)
            <= level
        ):
            return sources.withColumn("target", F.least(weight * level, cap))
        level = next_level


def plan_mix(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return each source's number of `whole` epochs and the sampling hash `cutoff` for its fractional epoch.

    Documents whose hash is at most `cutoff` get one extra repetition. They are selected in seeded hash order for as
    long as that brings the source closer to its target. A source therefore misses its target by at most half a
    document, and the same seed always selects the same documents.
    """
    whole_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    quotas = targets.select(
        _source_key("source").alias("key"),
        "source_size",
        "target",
        whole_epochs.alias("whole"),
    )
    hashed = materialize_as_table(
        sizes.groupBy(
            _source_key("source").alias("key"),
            _sampling_hash("doc_id", F.lit(seed)).alias("draw"),
        ).agg(F.sum("size").alias("size"))
    )
    block = F.shiftright("draw", 64 - _BLOCK_BITS)
    cumulative = with_preceding_sum(
        hashed, "before", F.col("size"), group=["key"], order=["draw"], block=block
    )
    remainder = F.col("target") - F.col("whole") * F.col("source_size")
    sampled = lookup(cumulative, quotas, "key", "inner", spread_by="draw").filter(
        F.col("before") + F.col("size") / 2 < remainder
    )
    cutoffs = sampled.groupBy("key").agg(F.max("draw").alias("cutoff"))
    return materialize_as_table(
        quotas.join(cutoffs, "key", "left")
        .withColumn("seed", F.lit(seed))
        .hint("rebalance")
    )


def with_repetitions(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `source_size`, `target` and `repetitions` to a DataFrame with `doc_id` and `source` columns.

    Within a source, rows that share an id or have a null id are sampled together. Sources missing from the plan get
    0 repetitions.
    """
    joined = _join_plan(
        df, pack_other_columns(df, "source_size", "target", "repetitions"), plan
    )
    return joined.select("row.*", "source_size", "target", "repetitions")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus: the columns of `docs`, with each row repeated as many times as the plan specifies."""
    temp_col = unique_column_name(docs)
    copies = F.explode(F.array_repeat(F.lit(True), "repetitions")).alias(temp_col)
    return (
        _join_plan(docs, pack_other_columns(docs), plan)
        .select("row.*", copies)
        .drop(temp_col)
    )


def _join_plan(df: DataFrame, payload: Column, plan: DataFrame) -> DataFrame:
    keyed = df.select(
        _source_key("source").alias("key"), "doc_id", payload.alias("row")
    )
    extra_repetition = F.when(
        _sampling_hash("doc_id", F.col("seed")) <= F.col("cutoff"), 1
    ).otherwise(0)
    repetitions = F.coalesce(F.col("whole") + extra_repetition, F.lit(0)).cast("int")
    return lookup(keyed, plan, "key", spread_by="doc_id").withColumn(
        "repetitions", repetitions
    )


def _source_key(source: str) -> Column:
    """Return a non-null join key that preserves the sort order of the source column, with null last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def _sampling_hash(doc_id: str, seed: Column) -> Column:
    return F.xxhash64(doc_id, seed)
