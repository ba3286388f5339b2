"""Near-duplicate document detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

1. Documents with identical shingle sets are deduplicated to their smallest id, so each exact copy costs only one row.
2. Representatives whose signatures match in a whole band share an LSH bucket.
3. Each bucket member is verified against one pivot. This is linear in the bucket size and resolves the common case:
   many near duplicates of a single text.
4. Buckets that still span several components are resolved exactly, in tiles sized by the measured work per
   partition. Members of the bucket's largest component need no comparison with each other. A tile is first filtered
   on parity bitmaps (the `outline` column), which give a guaranteed upper bound on the overlap, then verified on the
   full sets of the remaining candidates. It emits only the edges that merge components.
5. Pages that share a template collide in the same buckets without being near duplicates. So before tiling, the
   shingles exclusive to each member are counted. Members with so many that no two of them can match are flagged as
   mutually dissimilar (the `aloof` column) and are never compared with each other.

No bucket is capped or collected, and its full list of pairs is never materialised. Only step 4 can be superlinear,
when very many distinct texts are all just below the threshold and yet have almost no exclusive shingles.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainsight.llm.distribution import filter_by_ids, skew_join
from mainsight.llm.expressions import (
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from mainsight.llm.superminhash import (
    MAX_SLOTS,
    ShingleSets,
    compute_band_keys,
    compute_signatures,
)
from mainsight.llm.tasks import (
    to_byte_buffer,
    ship_library,
    iter_text_chunks,
    to_list_array,
)
from mainsight.llm.union_find import find_connected_components
from mainsight.operators.core.selection import keep_first
from mainsight.session import materialize_as_table

SHINGLES_PER_BLOCK = 1 << 20

_CHUNK_BYTES, _CHUNK_ROWS = 512 << 10, 512
# Fixed cost of a tile member, added to its shingle count. This limits a block to 1,024 members.
_MEMBER_WEIGHT = 1024
# With smaller blocks, replicating members to their tiles would cost more than comparing them.
_MIN_BLOCK_WEIGHT = 8 * _MEMBER_WEIGHT
_BITMAP_BITS = 2048
_TILE_KEY = ("bucket", "low_block", "high_block")
_MEMBER_COLUMNS = ("doc_id", "label", "aloof")


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size, Jaccard threshold and LSH parameters for near-duplicate detection.

    A pair exactly at the threshold shares no bucket with probability `(1 - threshold ** band_slots) ** n_bands`. With
    the defaults, this false-negative rate is 3 in a million, falling to 2 in a billion at a Jaccard index of 0.85.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    n_bands: int = 42
    band_slots: int = 6
    seed: int = 0

    def __post_init__(self):
        if not (
            self.shingle_words >= 1
            and 0 < self.threshold <= 1
            and 1 <= self.n_slots <= MAX_SLOTS
        ):
            raise ValueError(
                f"Shingles need a word, the threshold lies in (0, 1], and slots are at most {MAX_SLOTS}."
            )

    @property
    def n_slots(self) -> int:
        return self.n_bands * self.band_slots

    def holds(self, overlap, total_size):
        """Check the Jaccard threshold from two sets' intersection size and summed sizes. Accepts columns and arrays."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest connected id) and `kept` (the ids match) per row.

    Text is tokenised on ASCII whitespace, with A to Z lower-cased. Shingles are compared by 64-bit hashes. Null texts
    and texts without words match nothing. Rows with a null id also match nothing, and are kept with a null component.
    Rows that share an id count as one document. Other columns are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize_as_table(
        _compute_shingle_features(
            texts,
            similarity,
            _compute_sketch_columns,
            "set_key binary, buckets array<long>",
        )
    )
    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    representatives = materialize_as_table(
        keep_first(sketches.filter(is_eligible), ["set_key"], ["doc_id"])
    )

    members = _bucket_members(representatives)
    candidates = filter_by_ids(texts, members).distinct()
    details = materialize_as_table(
        _compute_shingle_features(
            candidates,
            similarity,
            _compute_verification_columns,
            "outline binary, shingles array<long>",
        )
    )
    non_pivots = _with_pivots(members)
    components = find_connected_components(
        _find_pivot_edges(non_pivots, details, similarity)
    )
    tiles = _build_tiles(
        _remaining_candidates(non_pivots, components),
        details,
        similarity,
        shingles_per_block,
    )
    tile_edges = _tile_links(tiles, details, similarity)
    if not tile_edges.isEmpty():
        components = find_connected_components(tile_edges.union(components))

    component_lookup = representatives.join(
        components, representatives.doc_id == components.node, "left"
    ).select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    joined = skew_join(
        sketches.drop("buckets"),
        component_lookup,
        "set_key",
        "left",
        spread_by="doc_id",
    )
    component = F.when(is_eligible, F.col("component_id")).otherwise(F.col("doc_id"))
    is_kept = component.eqNullSafe(F.col("doc_id"))
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping each group's smallest id and that id's first row by text. Preserves all columns."""
    groups = near_duplicate_groups(docs, similarity).filter(F.col("doc_id").isNotNull())
    id_stats = groups.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicate_ids = materialize_as_table(
        id_stats.filter(~F.col("kept") | (F.col("n_rows") > 1))
    )
    unique_docs = filter_by_ids(docs, duplicate_ids, "left_anti")
    if (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        return unique_docs
    row_number_col = unique_column_name(docs)
    ranked = filter_by_ids(docs, repeated_ids).withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
    )
    return unique_docs.union(
        ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)
    )


def _compute_shingle_features(
    texts: DataFrame,
    similarity: SimilarityConfig,
    columns: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and the features that `columns` computes from each text's shingle set."""

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_chunks(batch["text"], _CHUNK_BYTES, _CHUNK_ROWS):
                sets = ShingleSets.of(batch["text"][rows], similarity.shingle_words)
                features = columns(sets, similarity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_shingles": sets.sizes,
                        **features,
                    }
                )

    texts = texts.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(compute_features, f"doc_id long, n_shingles long, {schema}")


def _compute_sketch_columns(sets: ShingleSets, similarity: SimilarityConfig) -> dict:
    return {
        "set_key": [
            xxhash.xxh3_128_digest(elements.tobytes()) for elements in sets.each()
        ],
        "buckets": to_list_array(
            compute_band_keys(
                compute_signatures(sets, similarity.n_slots, similarity.seed),
                similarity.n_bands,
            )
        ),
    }


def _compute_verification_columns(sets: ShingleSets, _: SimilarityConfig) -> dict:
    """Return each set's `shingles` and its parity bitmap (`outline`), in which every shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    bit_indices = (
        np.repeat(np.arange(len(sets.sizes)) * _BITMAP_BITS, sets.sizes)
        + sets.elements % _BITMAP_BITS
    )
    flip_counts = np.bincount(
        bit_indices, minlength=len(sets.sizes) * _BITMAP_BITS
    ).reshape(-1, _BITMAP_BITS)
    return {
        "outline": [
            row.tobytes()
            for row in np.packbits(flip_counts.astype(np.uint8) & 1, axis=1)
        ],
        "shingles": pa.ListArray.from_arrays(
            sets.offsets.astype(np.int32), sets.elements
        ),
    }


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id` and `n_shingles` for the buckets with more than one member."""
    entries = representatives.select(
        F.explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("n_members"))
    shared_buckets = materialize_as_table(bucket_sizes.filter(F.col("n_members") > 1))
    return materialize_as_table(
        skew_join(
            entries, shared_buckets, "bucket", spread_by="doc_id", size="n_members"
        )
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Return non-pivot members with their bucket's `pivot`: the member in the most buckets, likely the original."""
    with_counts = members.withColumn(
        "n_buckets", F.count("*").over(Window.partitionBy("doc_id"))
    )
    centrality = F.shiftleft("n_buckets", 54) + F.shiftrightunsigned(
        F.xxhash64("doc_id"), 10
    )
    pivots = with_counts.groupBy("bucket").agg(
        F.max_by("doc_id", centrality).alias("pivot"), F.count("*").alias("n_rows")
    )
    joined = skew_join(
        members,
        materialize_as_table(pivots),
        "bucket",
        spread_by="doc_id",
        size="n_rows",
    )
    return materialize_as_table(
        joined.filter(F.col("doc_id") != F.col("pivot")).drop("n_rows")
    )


def _find_pivot_edges(
    non_pivots: DataFrame, details: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = materialize_as_table(non_pivots.select("pivot", "doc_id").distinct())
    pivot_sets = details.select(
        F.col("doc_id").alias("pivot"), F.col("shingles").alias("pivot_shingles")
    )
    joined = skew_join(pairs, pivot_sets, "pivot", spread_by="doc_id").join(
        details, "doc_id"
    )
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    with_overlap = with_struct_fields(joined, F.struct(overlap.alias("shared")))
    matches = with_overlap.filter(
        similarity.holds(
            F.col("shared"), F.col("n_shingles") + F.size("pivot_shingles")
        )
    )
    return materialize_as_table(
        matches.select(F.col("pivot").alias("one"), F.col("doc_id").alias("other"))
    )


def _remaining_candidates(non_pivots: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members that may have further matches, with their current component as `label` and `aloof` false."""
    # The pivot has been compared with every member, so a bucket needs two other members to have an unchecked pair.
    labelled = non_pivots.filter(F.col("n_members") > 2).join(
        components, non_pivots.doc_id == components.node, "left"
    )
    label = F.coalesce("component", "doc_id").alias("label")
    return materialize_as_table(
        labelled.select(
            "bucket", "doc_id", "n_shingles", label, F.lit(False).alias("aloof")
        )
    )


def _comparison_group() -> Column:
    """Return a key shared by members that need no mutual comparison: the component label, or null if `aloof`."""
    return F.when(~F.col("aloof"), F.col("label"))


def _unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets with more than one comparison group.

    `largest` is the key of the group with the highest weight, `inner_weight` is that weight, and `outer_weight` is
    the total weight of the other groups.
    """
    group_stats = members.groupBy("bucket", _comparison_group().alias("side")).agg(
        F.sum(F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight"),
        F.count("*").alias("n_members"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roll"),
    )
    buckets = group_stats.groupBy("bucket").agg(
        F.count("*").alias("n_sides"),
        F.sum("n_members").alias("n_members"),
        F.bit_xor("roll").alias("roll"),
        F.max_by("side", "weight").alias("largest"),
        F.max("weight").alias("inner_weight"),
        (F.sum("weight") - F.max("weight")).alias("outer_weight"),
    )
    # Different bands often produce identical buckets, so deduplicate on the membership checksum (`roll`).
    return materialize_as_table(
        keep_first(buckets.filter(F.col("n_sides") > 1), ["roll"], ["bucket"])
    )


def _with_block_counts(buckets: DataFrame, shingles_per_block: int) -> DataFrame:
    """Add `inner_blocks` and `outer_blocks`, so that no tile exceeds one shuffle partition's share of the total work.

    Blocks of weight `b` form tiles of weight `2 b`, which total about `linear_work + pairwise_work / b`. Equating the
    tile weight with one partition's share of that total gives a quadratic in `b`. `shingles_per_block` caps the result.
    """
    inner_weight = F.col("inner_weight").cast("double")
    outer_weight = F.col("outer_weight").cast("double")
    work = buckets.select(
        F.sum(inner_weight + outer_weight),
        F.sum(outer_weight * (outer_weight + 2 * inner_weight)),
    ).first()
    linear_work, pairwise_work = (total or 0.0 for total in work)
    n_partitions = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balanced_weight = (
        linear_work + math.sqrt(linear_work**2 + 8 * n_partitions * pairwise_work)
    ) / (4 * n_partitions)
    block_weight = min(max(balanced_weight, _MIN_BLOCK_WEIGHT), shingles_per_block)

    def count_blocks(weight: Column) -> Column:
        return F.least(F.ceil(weight / block_weight), F.col("n_members"))

    inner_blocks = F.when(
        inner_weight + outer_weight > block_weight, count_blocks(inner_weight)
    ).otherwise(0)
    return buckets.withColumns(
        {"inner_blocks": inner_blocks, "outer_blocks": count_blocks(outer_weight)}
    )


def _find_mutually_dissimilar_members(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `doc_id` of candidates with so many exclusive shingles that no two of them can be near duplicates.

    Such a set misses the threshold even against an equal-sized set containing all its non-exclusive shingles. The
    overlap of two such sets is at most the mean of their non-exclusive counts, so they miss it as well. An id with
    several texts is never returned.
    """
    n_partitions = (
        candidates.select(F.sum("n_shingles")).first()[0] or 0
    ) // SHINGLES_PER_BLOCK + 1
    partitioned = candidates.select("doc_id", "shingles").mapInArrow(
        lambda batches: _partition_shingles(batches, n_partitions),
        "slice long, shingles array<long>, holders array<long>",
    )
    partial_counts = partitioned.groupBy("slice").applyInArrow(
        _count_exclusive_shingles, "doc_id long, n_own long"
    )
    exclusive_counts = partial_counts.groupBy("doc_id").agg(
        F.sum("n_own").alias("n_own")
    )
    sizes = candidates.groupBy("doc_id").agg(
        F.count("*").alias("n_texts"), F.min("n_shingles").alias("size")
    )
    below_threshold = ~similarity.holds(
        F.col("size") - F.col("n_own"), 2 * F.col("size")
    )
    return materialize_as_table(
        exclusive_counts.join(sizes, "doc_id")
        .filter(below_threshold & (F.col("n_texts") == 1))
        .select("doc_id")
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each batch's distinct shingles into lists, with each shingle's `doc_id`, or null if shared."""
    for batch in batches:
        shingles = pc.list_flatten(batch["shingles"]).to_numpy()
        row_indices = pc.list_parent_indices(batch["shingles"])
        distinct, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        order = np.argsort(distinct % n_partitions, kind="stable")
        partition_ids, starts = np.unique(
            distinct[order] % n_partitions, return_index=True
        )
        owner_ids = batch["doc_id"].take(
            row_indices.take(pa.array(first_indices[order], mask=counts[order] > 1))
        )
        offsets = np.append(starts, len(order)).astype(np.int32)
        lists = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (distinct[order], owner_ids)
        )
        yield pa.record_batch(
            [partition_ids, *lists], names=["slice", "shingles", "holders"]
        )


def _count_exclusive_shingles(lists: pa.Table) -> pa.Table:
    _, first_indices, counts = np.unique(
        pc.list_flatten(lists["shingles"]).to_numpy(),
        return_index=True,
        return_counts=True,
    )
    owner_ids = (
        pc.list_flatten(lists["holders"]).take(first_indices[counts == 1]).drop_null()
    )
    return pa.table(owner_ids.value_counts().flatten(), names=["doc_id", "n_own"])


def _build_tiles(
    members: DataFrame,
    details: DataFrame,
    similarity: SimilarityConfig,
    shingles_per_block: int,
) -> DataFrame:
    """Split the unresolved buckets into tiles, with each member's `doc_id`, `label` and `aloof` flag.

    Members outside the largest comparison group fill the first blocks, and a tile pairs one of those with any block.
    The tile count is therefore linear for a bucket whose members are mostly in one component or mutually dissimilar.
    """
    n_outer = F.col("outer_blocks")
    n_inner = F.col("inner_blocks")
    in_largest = _comparison_group().eqNullSafe(F.col("largest"))
    candidates = skew_join(
        members, _unresolved_buckets(members), "bucket", spread_by="doc_id"
    )
    dissimilar_ids = _find_mutually_dissimilar_members(
        filter_by_ids(details, candidates.filter(~in_largest)), similarity
    )
    members = members.drop("aloof").join(
        dissimilar_ids.withColumn("aloof", F.lit(True)), "doc_id", "left"
    )
    members = materialize_as_table(members.fillna({"aloof": False}))
    unresolved = _with_block_counts(_unresolved_buckets(members), shingles_per_block)

    is_inner = in_largest & (n_inner > 0)
    id_hash = F.xxhash64("doc_id")
    replicated = skew_join(members, unresolved, "bucket", spread_by="doc_id").select(
        "bucket",
        *_MEMBER_COLUMNS,
        F.when(is_inner, n_outer + F.pmod(id_hash, n_inner))
        .otherwise(F.pmod(id_hash, n_outer))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
            )
        ).alias("partner"),
    )
    block_pair = F.least("block", "partner").alias("low_block"), F.greatest(
        "block", "partner"
    ).alias("high_block")
    return replicated.select("bucket", *block_pair, *_MEMBER_COLUMNS)


def _tile_links(
    tiles: DataFrame, details: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    candidates = (
        tiles.join(details.select("doc_id", "n_shingles", "outline"), "doc_id")
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _prefilter_tile(tile, similarity), tiles.schema.toNullable()
        )
    )
    return materialize_as_table(
        candidates.join(details, "doc_id")
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, similarity), "one long, other long"
        )
    )


def _iter_candidate_matches(
    tile: pa.Table, labels: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield members with their candidates from other components that pass the bitmap filter, each pair once.

    The caller may update `labels` during iteration.
    """
    bitmaps = (
        to_byte_buffer(tile["outline"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(tile), -1)
    )
    sizes = tile["n_shingles"].to_numpy()
    unique_labels, counts = np.unique(labels, return_counts=True)
    is_dissimilar = tile["aloof"].to_numpy()
    is_pending = np.ones(len(tile), bool)
    in_largest = max(
        is_dissimilar, labels == unique_labels[counts.argmax()], key=np.count_nonzero
    )
    for member in np.flatnonzero(~in_largest):
        is_pending[member] = False
        others = np.flatnonzero(
            is_pending
            & (labels != labels[member])
            & ~(is_dissimilar & is_dissimilar[member])
        )
        hamming_distance = np.bitwise_count(bitmaps[others] ^ bitmaps[member]).sum(
            axis=1, dtype=np.int64
        )
        min_difference = np.maximum(
            hamming_distance, np.abs(sizes[others] - sizes[member])
        )
        total_size = sizes[others] + sizes[member]
        if len(
            candidates := others[
                similarity.holds((total_size - min_difference) // 2, total_size)
            ]
        ):
            yield member, candidates


def _prefilter_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    has_candidate = np.zeros(len(tile), bool)
    for member, candidates in _iter_candidate_matches(
        tile, tile["label"].to_numpy(), similarity
    ):
        has_candidate[member] = has_candidate[candidates] = True
    return tile.filter(has_candidate).drop_columns(["n_shingles", "outline"])


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    ids, sizes, labels = (
        tile[name].to_numpy().copy() for name in ("doc_id", "n_shingles", "label")
    )
    # Dictionary-encode the tile's shingles so that each membership test is a single array lookup.
    encoded = pc.list_flatten(tile["shingles"]).combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    starts = np.cumsum(sizes) - sizes
    sets = np.split(codes, starts[1:])
    n_non_exclusive = np.add.reduceat(
        np.bincount(codes)[codes] > 1, starts, dtype=np.int64
    )
    last_seen_in = np.full(len(encoded.dictionary), -1, np.int32)
    edges = []
    for member, bitmap_matches in _iter_candidate_matches(tile, labels, similarity):
        max_overlap = np.minimum(
            n_non_exclusive[member], n_non_exclusive[bitmap_matches]
        )
        if not len(
            candidates := bitmap_matches[
                similarity.holds(max_overlap, sizes[member] + sizes[bitmap_matches])
            ]
        ):
            continue
        last_seen_in[sets[member]] = member
        is_shared = (
            last_seen_in[
                np.concatenate([sets[candidate] for candidate in candidates.tolist()])
            ]
            == member
        )
        overlap = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        for duplicate in candidates[
            similarity.holds(overlap, sizes[member] + sizes[candidates])
        ]:
            if labels[duplicate] != labels[member]:
                labels[labels == labels[duplicate]] = labels[member]
                edges.append((ids[member], ids[duplicate]))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["one", "other"]
    )
