"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Every stage takes the session, a documents DataFrame and the input table directory. Each result is materialized to
shared storage, so a stage reads exactly the previous stage's output and losing an executor does not recompute earlier
stages. All stages except the last preserve the input columns. Only `doc_id`, `text` and `source` are required; other
columns pass through regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainsight.llm import mixing, near_duplicates, quality, queries
from mainsight.llm.expressions import unique_column_name
from mainsight.llm.personal_data import detection
from mainsight.session import materialize_as_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score, based on their nearest labelled neighbours, is below the threshold.

    Null text is scored as empty. Duplicate rows are kept or dropped together, and rows with a null ID are scored too.
    """
    model = quality.fit_quality_model(docs, queries.read_table(spark, sf_dir, "labels"))
    score_col = f"{unique_column_name(docs)}_score"
    return (
        quality.with_quality(docs, model, score_col)
        .filter(F.col(score_col) >= queries.QUALITY_THRESHOLD)
        .drop(score_col)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the lowest ID in each cluster that shares 80% of its five-word shingles.

    Rows with the same ID are deduplicated. Rows with no words (including null text) or a null ID are all kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and adjust `n_chars`, if present, by the change in length.

    No rows are dropped, and null text stays null.
    """
    original_length_col = f"{unique_column_name(docs)}_length"
    redacted_df = detection.redact(
        docs.withColumn(original_length_col, F.length("text")),
        detection.default_detector(spark),
    )
    length_delta = F.coalesce(F.length("text") - F.col(original_length_col), F.lit(0))
    column_updates = (
        {"n_chars": F.col("n_chars") + length_delta}
        if "n_chars" in docs.columns
        else {}
    )
    return redacted_df.withColumns(column_updates).drop(original_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size.

    Repeated documents keep their `doc_id`. Null counts as a separate source and null text has size 0. Within a
    source, rows with the same ID or a null ID are sampled together.
    """
    return mixing.apply_mix(docs, queries.build_mix_plan(mixing.measure(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token `ids` and the document spans (`pieces`) they come from.

    Every input row is packed, identified by `doc_id` and `copy_id`. Null or empty text yields only the end token.
    """
    return queries.training_sequences(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
