"""Exact set-similarity join that finds all (block, template) pairs meeting a token containment threshold.

Uses the PPJoin filters (Xiao, Wang, Lin and Yu, 2008), adapted for containment. Both sides sort their tokens in the
same global order, rarest first. A template with `size` tokens matches a block that shares at least `needed` of them:

- length filter: the block must have at least `needed` tokens;
- prefix filter: the block must share one of the template's first `size - needed + 1` tokens, so only those are indexed;
- positional filter: after a shared token, both sides must have enough tokens left to reach the required overlap.

The filters prune only pairs that cannot match. The remaining candidates are verified against their full token sets.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.llm.expressions import with_struct_fields
from mainsight.operators.core.lookup import lookup


def containment_join(
    blocks: DataFrame, templates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return `block`, `template` and `containment` for pairs with containment of at least `threshold`.

    Containment is the fraction of the template's tokens found in the block. Each input has a unique key of any type,
    named `block` or `template`, and `ranks`, its distinct token ranks in ascending order. Any ranking gives the same
    result, but ranking by ascending frequency is cheapest. Empty or null sets match nothing. Templates are broadcast
    if they fit the session's broadcast threshold; otherwise the joins are salted.
    """
    template_tokens = templates.select("template", F.col("ranks").alias("wanted"))
    candidates = lookup(
        candidate_pairs(blocks, templates, threshold),
        template_tokens,
        "template",
        "inner",
        spread_by="block",
    )
    overlap = F.size(F.array_intersect("wanted", "ranks")).alias("shared")
    scored_pairs = with_struct_fields(
        candidates.join(blocks.select("block", "ranks"), "block"), F.struct(overlap)
    )
    return scored_pairs.filter(F.col("shared") >= F.col("needed")).select(
        "block", "template", (F.col("shared") / F.size("wanted")).alias("containment")
    )


def candidate_pairs(
    blocks: DataFrame, templates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct pairs that pass all three filters, with the minimum token overlap in `needed`."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold lies above 0 and at most at 1.")
    size = F.size("ranks").cast("long")
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = F.call_function(
        "div", size * numerator + denominator - 1, F.lit(denominator)
    )
    prefixes = (
        templates.filter(size > 0)
        .select(
            "template",
            size.alias("size"),
            min_overlap.alias("needed"),
            F.posexplode("ranks").alias("at", "rank"),
        )
        .select(
            "template",
            "needed",
            "rank",
            (F.col("size") - F.col("at") - 1).alias("template_rest"),
        )
        .filter(F.col("template_rest") + 1 >= F.col("needed"))
    )
    block_tokens = blocks.select(
        "block", size.alias("size"), F.posexplode("ranks").alias("at", "rank")
    )
    matches = lookup(block_tokens, prefixes, "rank", "inner", spread_by="block").filter(
        F.col("size") >= F.col("needed")
    )
    # Every shared token up to a pair's last match is in the prefix, so it is already included in the count.
    remaining_tokens = F.least("template_rest", F.col("size") - F.col("at") - 1)
    upper_bounds = matches.groupBy("block", "template", "needed").agg(
        (F.count("*") + F.min(remaining_tokens)).alias("at_most")
    )
    return upper_bounds.filter(F.col("at_most") >= F.col("needed")).drop("at_most")
