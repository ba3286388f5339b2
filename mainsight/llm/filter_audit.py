"""Audit a chain of cleaning filters: removals, overlap and loss of labeled documents for every filter order.

A chain attributes each removal to the first filter that a document fails, so its statistics depend as much on the
order as on the filters. The audit evaluates every filter once per document and derives all orders from the result.

Documents are counted by part and by the bitmask of failed filters. Each group is expanded into an array with one struct
of weighted counts per order and step, and the arrays are summed element-wise within each part. The orders therefore add
no per-document cost, and each part collects at most one array per mask. Everything runs in the JVM.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import permutations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.llm.distribution import skew_join
from mainsight.llm.expressions import WORD_PATTERN, numeric_array_literal
from mainsight.session import materialize_as_table

# A predicate over a document's text and word array that is true if the document fails the filter.
Filter = Callable[[Column, Column], Column]

# Limits the array literal of permutations, which is broadcast with the query plan: six filters have 720 orders.
MAX_FILTERS = 6

_COUNT_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
)


def too_short(min_words: int) -> Filter:
    return lambda _, words: F.size(words) < min_words


def too_repetitive(min_distinct_pct: int) -> Filter:
    return lambda _, words: 100 * _array_length(
        F.array_distinct(words)
    ) < min_distinct_pct * _array_length(words)


def too_many_capitals(max_pct: int) -> Filter:
    """Return a filter that rejects texts in which A-Z make up more than `max_pct` percent of all code points."""

    def fails(text: Column, _: Column) -> Column:
        n_capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
        return 100 * n_capitals > max_pct * F.length(text).cast("long")

    return fails


def matches_pattern(pattern: str) -> Filter:
    return lambda text, _: text.rlike(pattern)


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Filter],
    copies: str | None = None,
    part: str = "source",
) -> DataFrame:
    """Return one row per `part`, `filter_order` (an array of names) and 1-based `step`, with its `filter` and counts.

    - `kept`: documents remaining after the step; `removed`: documents removed by the step;
    - `redundant`: documents that fail the filter but were removed earlier; `unique_fails`: those that fail only it;
    - `good_lost` and `toxic_lost`: documents removed by the step that have `quality` or `toxic` 1 in `labels`;
    - `shapley`: the filter's `removed` summed over all orders, i.e. its Shapley value times the number of orders.

    `copies` names an additional deduplication filter. A document fails it if one with a smaller `doc_id` has the same
    text, in any part and even if another filter removes that one. Null texts and parts are treated as empty strings,
    and a null filter result counts as a pass. Every row is counted: rows that tie for the smallest id of a text all
    pass `copies`, as do rows with a null id. A document has a label if any of its rows in `labels` does. Other columns
    are ignored. Empty input returns no rows.
    """
    names = [*filters, *([copies] if copies else [])]
    if not 1 <= len(set(names)) == len(names) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters with different names."
        )
    return evaluate_filter_orders(
        count_by_failure_mask(docs, labels, list(filters.values()), bool(copies), part),
        names,
    )


def count_by_failure_mask(
    docs: DataFrame,
    labels: DataFrame,
    filters: Sequence[Filter],
    flag_duplicates: bool,
    part: str = "source",
) -> DataFrame:
    """Return `n_docs`, `n_good` and `n_toxic` per `part` and failure `mask`.

    Failing filter `i` sets bit `i`. With `flag_duplicates`, duplicates set the bit after the last filter's.
    Texts are read once and compared by SHA-256 digest to avoid shuffling them.
    """
    text = F.col("text")
    normalized = docs.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    tokenized = normalized.withColumn(
        "words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    )
    mask = reduce(
        add,
        (
            _bit_flag(fails(text, F.col("words")), index)
            for index, fails in enumerate(filters)
        ),
        F.lit(0),
    )
    flagged = tokenized.select(
        "doc_id", "part", mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    if flag_duplicates:
        flagged = materialize_as_table(flagged)
        digest_stats = flagged.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
        )
        duplicate_digests = materialize_as_table(
            digest_stats.filter(F.col("n_rows") > 1)
        )
        flagged = skew_join(
            flagged,
            duplicate_digests,
            "digest",
            "left",
            spread_by="doc_id",
            size="n_rows",
        )
        flagged = flagged.withColumn(
            "mask",
            F.col("mask")
            + _bit_flag(F.col("doc_id") > F.col("first_id"), len(filters)),
        )
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("is_good"),
        F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
    )
    grouped = flagged.join(doc_labels, "doc_id", "left").groupBy("part", "mask")
    return grouped.agg(
        F.count("*").alias("n_docs"),
        F.count_if("is_good").alias("n_good"),
        F.count_if("is_toxic").alias("n_toxic"),
    )


def evaluate_filter_orders(mask_counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the `audit_filters` result from the output of `count_by_failure_mask` for the named filters."""
    n_filters = len(names)
    all_orders = list(permutations(range(n_filters)))
    orders = numeric_array_literal(all_orders, "array<int>")
    step_counts = mask_counts.select(
        "part", F.flatten(F.transform(orders, _step_counts_for_order)).alias("steps")
    )

    zero_counts = F.array_repeat(
        _counts_struct(dict.fromkeys(_COUNT_COLUMNS, F.lit(0))),
        len(all_orders) * n_filters,
    )
    total = F.aggregate(
        F.collect_list("steps"),
        zero_counts,
        lambda acc, steps: F.zip_with(acc, steps, _add_counts),
    )
    part_totals = step_counts.groupBy("part").agg(total.alias("steps"))

    def annotate_step(counts: Column, index: Column) -> Column:
        order = orders[F.floor(index / n_filters).cast("int")]
        step = index % n_filters
        fields = {
            "order": order,
            "step": step + 1,
            "bit": order[step],
            "counts": counts,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def sum_removed(bit: Column) -> Column:
        filter_steps = F.filter("steps", lambda step: step["bit"] == bit)
        return F.aggregate(
            filter_steps,
            F.lit(0).cast("long"),
            lambda acc, step: acc + step["counts"]["removed"],
        )

    filter_names = F.lit(list(names))
    shapley = F.transform(F.sequence(F.lit(0), F.lit(n_filters - 1)), sum_removed)
    steps = part_totals.withColumn("steps", F.transform("steps", annotate_step)).select(
        "part", shapley.alias("sums"), "steps"
    )
    return steps.select("part", "sums", F.inline("steps")).select(
        "part",
        F.transform("order", lambda bit: filter_names[bit]).alias("filter_order"),
        "step",
        filter_names[F.col("bit")].alias("filter"),
        "counts.*",
        F.col("sums")[F.col("bit")].alias("shapley"),
    )


def _step_counts_for_order(order: Column) -> Column:
    """Return the counts that one (`part`, `mask`) group contributes at each step of a filter order."""

    def apply_step(state: Column, bit: Column) -> Column:
        fails = F.getbit("mask", bit) == 1
        is_remaining = state["is_left"]
        metrics = {
            "kept": (is_remaining & ~fails, "n_docs"),
            "removed": (is_remaining & fails, "n_docs"),
            "redundant": (~is_remaining & fails, "n_docs"),
            "unique_fails": (fails & (F.bit_count("mask") == 1), "n_docs"),
            "good_lost": (is_remaining & fails, "n_good"),
            "toxic_lost": (is_remaining & fails, "n_toxic"),
        }
        counts = _counts_struct(
            {
                name: cond.cast("long") * F.col(weight)
                for name, (cond, weight) in metrics.items()
            }
        )
        return F.struct(
            (is_remaining & ~fails).alias("is_left"),
            F.array_append(state["steps"], counts).alias("steps"),
        )

    empty_steps = F.array_repeat(
        _counts_struct(dict.fromkeys(_COUNT_COLUMNS, F.lit(0))), 0
    )
    initial_state = F.struct(F.lit(True).alias("is_left"), empty_steps.alias("steps"))
    return F.aggregate(order, initial_state, apply_step, lambda state: state["steps"])


def _add_counts(one: Column, other: Column) -> Column:
    return _counts_struct({name: one[name] + other[name] for name in _COUNT_COLUMNS})


def _counts_struct(values: Mapping[str, Column]) -> Column:
    return F.struct(*(values[name].cast("long").alias(name) for name in _COUNT_COLUMNS))


def _bit_flag(is_set: Column, index: int) -> Column:
    return F.when(is_set, 1 << index).otherwise(0)


def _array_length(items: Column) -> Column:
    return F.size(items).cast("long")
