"""Fit a personal data detector and apply it using only built-in Spark functions, without a shuffle."""

import codecs
import json
import math
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mainsight.llm.expressions import let, prefix_scan, unique_column_name
from mainsight.llm.personal_data.boosting import BoostedTrees
from mainsight.llm.personal_data.candidates import KINDS, candidate_spans
from mainsight.llm.personal_data.examples import generate_synthetic_examples

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"


@dataclass(frozen=True)
class Detector:
    """A calibrated model and, for each kind, the minimum probability at which a candidate is accepted."""

    model: BoostedTrees
    thresholds: dict[str, float]


def fit_detector(
    labelled: DataFrame,
    *,
    max_candidates: int = 50_000,
    precision: float = 0.98,
    n_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> Detector:
    """Fit a detector on texts whose `spans` (see `LABELLED_SCHEMA`) list all their personal data; null means none.

    At most `max_candidates` uncertain candidates are collected to the driver and split 75/25 by text hash. The larger
    split trains the trees. The held-out split calibrates them and sets each kind's threshold to the lowest probability
    of at least 0.5 that reaches `precision`. If a kind never reaches it, only its `is_certain` spans are accepted.
    """
    candidate = F.col("candidate")
    is_labelled = F.exists(
        "spans", lambda span: _span_key(span) == _span_key(candidate)
    )
    rows = (
        labelled.select(
            "text",
            "spans",
            F.explode(candidate_spans(F.col("text"))).alias("candidate"),
        )
        .filter(~candidate["is_certain"])
        .select(
            F.xxhash64("text").alias("draw"),
            "candidate.*",
            F.coalesce(is_labelled, F.lit(False)).alias("label"),
        )
        .orderBy("draw", "start", "end", "kind", "features")
        .take(max_candidates)
    )
    if not rows:
        return Detector(BoostedTrees((0.0,)), dict.fromkeys(KINDS, math.inf))
    columns = (
        np.array([row[name] for row in rows])
        for name in ("features", "label", "kind", "draw")
    )
    features, labels, kinds, text_hashes = columns
    held_out = text_hashes % 4 == 0
    model = BoostedTrees.fit(
        features[~held_out], labels[~held_out], n_trees, depth, learning_rate
    )
    model = model.calibrated(features[held_out], labels[held_out])
    probs = model.probabilities(features)
    held_out_by_kind = {kind: held_out & (kinds == kind) for kind in KINDS}
    return Detector(
        model,
        {
            kind: _threshold_for_precision(probs[mask], labels[mask], precision)
            for kind, mask in held_out_by_kind.items()
        },
    )


@cache
def default_detector(spark: SparkSession) -> Detector:
    """Return a detector fitted on `generate_synthetic_examples`. Fit your own if you have labelled texts."""
    examples = F.from_json(
        F.lit(json.dumps(generate_synthetic_examples())),
        f"array<struct<{LABELLED_SCHEMA}>>",
    )
    return fit_detector(spark.range(0, 1, numPartitions=1).select(F.inline(examples)))


def with_personal_spans(
    docs: DataFrame, detector: Detector, output_col: str = "spans"
) -> DataFrame:
    """Add `output_col`, an array of spans (`kind`, `start`, `end`, `is_certain`, `probability`) sorted by start.

    Offsets are zero-based code points, end exclusive. Well-formed email and IPv4 addresses, card numbers and
    international phone numbers are marked `is_certain` and always included, even if two kinds overlap. Other
    candidates are included if they meet their threshold and are not contained in another span. A null or empty text
    has no spans.
    """
    temp_col = unique_column_name(docs)
    scored = F.expr(
        f"""transform({temp_col}, span -> named_struct(
            'kind', span.kind, 'start', span.start, 'end', span.end, 'is_certain', span.is_certain,
            'probability', if(span.is_certain, 1D, {detector.model.sql("span.features")})))"""
    )
    thresholds = F.create_map(
        *(F.lit(part) for pair in detector.thresholds.items() for part in pair)
    )
    accepted = F.filter(
        scored,
        lambda span: span["is_certain"]
        | (span["probability"] >= thresholds[span["kind"]]),
    )
    # The explode stops Spark from inlining the whole detection expression into downstream filters and projections.
    spans = F.explode(F.array(_drop_contained_spans(accepted)))
    return (
        docs.withColumn(temp_col, candidate_spans(F.col("text")))
        .withColumn(output_col, spans)
        .drop(*{temp_col} - {output_col})
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each detected span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder, named after the first. Texts without spans, including nulls,
    are unchanged.
    """
    spans_col = f"{unique_column_name(docs)}_spans"
    docs_with_spans = with_personal_spans(docs, detector, spans_col)
    redacted_text = F.when(
        F.size(spans_col) > 0, _redact_spans(F.col("text"), F.col(spans_col))
    ).otherwise(F.col("text"))
    return docs_with_spans.withColumn("text", redacted_text).drop(spans_col)


def _span_key(span: Column) -> Column:
    return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))


def _threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.unique(np.append(probs[probs > 0.5], 0.5)):
        accepted_labels = labels[probs >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return float(threshold)
    return math.inf


def _max_preceding_ends(spans: Column) -> Column:
    """Return the maximum `end` of the spans preceding each span, plus a final entry covering all spans."""
    return F.array_prepend(
        prefix_scan(spans["end"], lambda acc, x: F.greatest(acc, x)), 0
    )


def _drop_contained_spans(spans: Column) -> Column:
    def with_sort_keys(span: Column) -> Column:
        sort_keys = (
            span["start"],
            -span["end"],
            ~span["is_certain"],
            -span["probability"],
        )
        return F.struct(
            *(key.alias(f"key{i}") for i, key in enumerate(sort_keys)),
            span.alias("span"),
        )

    def drop_contained(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered, lambda span, i: span["is_certain"] | (span["end"] > max_ends[i])
        )

    sorted_spans = F.sort_array(F.transform(spans, with_sort_keys))["span"]
    return let(
        sorted_spans,
        lambda ordered: let(
            _max_preceding_ends(ordered),
            lambda max_ends: drop_contained(ordered, max_ends),
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 so that each offset lookup takes constant time."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM that is part of the text.
            content = F.concat(
                F.lit(codecs.BOM_UTF32_BE),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(content, "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            _max_preceding_ends(spans),
            lambda max_ends: build_redacted_text(utf32, max_ends),
        ),
    )
