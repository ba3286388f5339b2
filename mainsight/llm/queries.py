"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mainsight.llm import (
    filter_audit,
    language,
    licenses,
    mixing,
    multi_index,
    near_duplicates,
    packing,
    quality,
    sharding,
    token_store,
    whitening,
)
from mainsight.llm.expressions import (
    numeric_array_literal,
    resize_vector,
    with_struct_fields,
)
from mainsight.llm.personal_data import detection
from mainsight.llm.personal_data.candidates import KINDS
from mainsight.llm.tokenizing import resolve_tokenizer_path
from mainsight.session import new_scratch_path, repartition_if_small

log = logging.getLogger(__name__)

N_SHARDS = 8
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 0
SEQUENCE_LENGTH = 2048
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
N_NEIGHBOURS, QUERY_STRIDE = 20, 20
QUALITY_THRESHOLD = 0.3
N_COMPONENTS = 32
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
CLEANING_FILTERS = {
    "A": filter_audit.too_short(min_words=50),
    "B": filter_audit.too_repetitive(min_distinct_pct=65),
    "C": filter_audit.too_many_capitals(max_pct=5),
    "D": filter_audit.matches_pattern("[#$%&*|]"),
}
COPY_FILTER = "E"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has too few input splits to use every core."""
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all documents through a token store and return each one's offset, token count and checksum."""
    store_path = new_scratch_path(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    token_store.write_token_store(
        docs, store_path, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    stored = token_store.read_token_store(spark, store_path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding one requires full resharding."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_documents(spark, folder).select(
        "doc_id", "text", checksum.alias("text_crc32")
    )
    return sharding.assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents when fitting the profiles."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", "lang", _in_fold(2, of=4).alias("held_out")
    )
    profiles = language.fit_language_profiles(docs.filter(~F.col("held_out")))
    return language.with_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = read_documents(spark, folder)
    pieces = packing.split_into_pieces(
        docs,
        resolve_tokenizer_path(PACKING_VOCABULARY),
        PACKING_END_ID,
        SEQUENCE_LENGTH,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, along with its source's size and target."""
    sizes = mixing.measure(read_documents(spark, folder))
    mixed = mixing.with_repetitions(sizes, build_mix_plan(sizes))
    sampled_words = (F.col("size") * F.col("repetitions")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "repetitions"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and digest of high-confidence PII spans, plus all spans that would be redacted."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    docs_with_spans = detection.with_personal_spans(
        docs, detection.default_detector(spark)
    )
    certain_spans = F.filter("spans", lambda span: span["is_certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return docs_with_spans.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest neighbours by inner product of each embedding whose id is a multiple of `QUERY_STRIDE`."""
    index = multi_index.build_index(
        multi_index.select_valid_vectors(read_table(spark, folder, "embeddings"))
    )
    queries = index.entries.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    budget = multi_index.tune_search_budget(index, queries, N_NEIGHBOURS)
    log.info(
        "Recall %.3f when a query meets %d of %d entries",
        budget.recall,
        budget.n_entries,
        index.cell_sizes.sum(),
    )
    return multi_index.search(index, queries, N_NEIGHBOURS, budget.n_entries)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    config = near_duplicates.SimilarityConfig(shingle_words=2)
    return near_duplicates.near_duplicate_groups(read_documents(spark, folder), config)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels when fitting the model."""
    train_labels = read_table(spark, folder, "labels").filter(~_in_fold(0, of=5))
    model = quality.fit_quality_model(
        read_table(spark, folder, "documents"), train_labels
    )
    scored = quality.with_quality(
        read_documents(spark, folder).select("doc_id", "text"), model
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leading whitened components of each valid embedding, one per row, with fit diagnostics.

    Entries are quantized to fixed point so that `deviation` is exact. It is the squared distance from the mean times
    `n` squared, where `n` is the number of vectors. It is null on 64-bit overflow, which happens for unit vectors at
    about 47 million rows. An entry outside the fixed-point range is treated as infinite.
    """
    valid = read_table(spark, folder, "embeddings").filter(
        whitening.is_valid_vector(F.col("embedding"))
    )
    dimension = valid.select(F.max(F.size("embedding"))).first()[0] or 0
    quantized = F.transform(
        resize_vector(F.col("embedding"), dimension), _to_fixed_point
    )
    vectors = with_struct_fields(valid, F.struct(quantized.alias("embedding"))).select(
        "vec_id", "embedding"
    )
    vectors = vectors.filter(whitening.is_valid_vector(F.col("embedding")))
    model = whitening.fit_whitening(vectors, N_COMPONENTS)
    log.info(
        "Residual %.1e after %d passes over %d vectors",
        model.residual,
        model.n_passes,
        model.n_rows,
    )

    sums_by_pos = (
        vectors.select(F.posexplode("embedding")).groupBy("pos").agg(F.try_sum("col"))
    )
    sums = numeric_array_literal(
        [total for _, total in sorted(sums_by_pos.collect())], "long"
    )
    n = F.lit(model.n_rows).cast("long")
    diffs = F.zip_with(
        "embedding",
        sums,
        lambda entry, total: F.try_subtract(F.try_multiply(n, entry), total),
    )
    deviation = F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    whitened = whitening.with_whitened(vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    # With a non-outer explode, Spark would infer an empty-array filter that recomputes the projection of every vector.
    whitened = whitened.filter(F.lit(len(model.variances) > 0))
    return whitened.select(
        "vec_id", "deviation", F.posexplode_outer("whitened")
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        numeric_array_literal(model.explained, "double")[F.col("pos")].alias(
            "explained"
        ),
        F.lit(model.identity_error).alias("identity_error"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base phrase positions and labels, plus the labels of all its license notices."""
    summary = licenses.scan_licenses(read_table(spark, folder, "documents")).summary()
    return summary.select(
        "doc_id",
        "n_words",
        F.col("n_places").alias("n_base"),
        F.col("first_place").alias("first_word"),
        F.col("last_place").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents each of the five cleaning filters removes per source, at every step of every filter order."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    audit = filter_audit.audit_filters(
        docs, labels, CLEANING_FILTERS, copies=COPY_FILTER
    )
    return audit.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


def build_mix_plan(sizes: DataFrame) -> DataFrame:
    """Build the production mix plan from per-document sizes."""
    sources = mixing.with_cyclic_weights(mixing.source_sizes(sizes), SOURCE_WEIGHTS)
    return mixing.plan_mix(sizes, mixing.water_fill(sources, MIX_VOLUME, MAX_EPOCHS))


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pack `docs` into training sequences of token ids using the production settings."""
    return packing.training_sequences(
        docs,
        resolve_tokenizer_path(PACKING_VOCABULARY),
        PACKING_END_ID,
        SEQUENCE_LENGTH,
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _to_fixed_point(entry: Column) -> Column:
    scaled = entry * GRID_STEPS
    return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + GRID_ORIGIN)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` values, sorted by kind and then start."""

    def to_sortable_struct(span: Column) -> Column:
        label = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
            "label"
        )
        return F.struct(
            F.array_position(F.lit(list(KINDS)), span["kind"]),
            span["start"],
            span["end"],
            label,
        )

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_struct))["label"], ","
    )
