"""Pack documents into training sequences with the minimum bin slack heuristic (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing is planned on the length histogram, which has at most
`capacity` entries regardless of corpus size. The plan is a short list of patterns, each with the number of
sequences that use it. Spark then ranks the pieces within each length and joins them to their placements in the plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.llm.expressions import pack_other_columns, text_or_empty
from mainsight.llm.tasks import (
    from_byte_buffer,
    release_memory,
    ship_library,
    iter_text_chunks,
)
from mainsight.llm.tokenizing import CHUNK_ROWS, ID_TYPE, TextEncoder
from mainsight.operators.core.sequences import with_group_row_number
from mainsight.session import materialize_as_table

# Maps piece length to the number of such pieces in one sequence, longest first.
Pattern = dict[int, int]

_CHUNK_BYTES = 1 << 20
_PIECES_PER_BLOCK, _LEAST_BLOCKS = 1_000_000, 32
_PLACEMENT_COLUMNS = (
    "place_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    compress: bool = False,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian 32-bit integers). `end_id` is appended to
    each document, so a null or empty text yields a single one-token piece. Only documents longer than `capacity` are
    split, and only their first piece may be shorter than that. Rows with null or duplicate ids are processed like any
    other. Other columns are ignored. With `compress`, `ids` is a zstandard frame.
    """
    spark = docs.sparkSession
    ship_library(spark)
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path, end_id))

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES, CHUNK_ROWS):
                pieces = _pieces(
                    batch["doc_id"][chunk],
                    *encoder.value.encode(batch["text"][chunk]),
                    capacity,
                )
                yield _compress_ids(pieces) if compress else pieces
        release_memory()

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset`, both contiguous from 0, to pieces that have `doc_id`, `piece` and `length`.

    All other columns are passed through, so drop `ids` first if only the layout is needed. Duplicate rows are placed
    separately. The result does not depend on the input partitioning. Raises `ValueError` if a length is null or not
    between 1 and `capacity`.
    """
    row_struct = pack_other_columns(pieces, "sequence_id", "offset").alias("row")
    materialized = materialize_as_table(
        pieces.select(F.col("length").cast("long"), row_struct)
    )
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Every piece needs a length between 1 and {capacity}.")

    n_blocks = max(sum(histogram.values()) // _PIECES_PER_BLOCK, _LEAST_BLOCKS)
    order_cols = ["row.doc_id", "row.piece"]
    ranked = with_group_row_number(
        materialized,
        "rank",
        group=["length"],
        order=order_cols,
        block=F.pmod(F.xxhash64(*order_cols), n_blocks),
    )
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_placement_table(plan_sequences(histogram, capacity))
        )
    )
    rank, length = F.col("rank"), F.col("length")
    joined = ranked.join(
        placements,
        [
            length == placements.place_length,
            rank >= placements.first_rank,
            rank < placements.end_rank,
        ],
    )
    return joined.select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated `ids` and ordered metadata in `pieces` for attention masks."""
    pieces = F.sort_array(F.collect_list(_piece_struct(packed))).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.about").alias("pieces")
    )


def training_sequences(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize, split and pack documents into sequences in the format of `assemble_sequences`.

    Each piece has the metadata from `split_into_pieces`, plus `copy_id` and `offset`. `copy_id` identifies the input
    row, even if its id is null or duplicated, so every document can be reconstructed. `copy_id` and `sequence_id` are
    unique but not contiguous. Pieces that fill a whole sequence are never shuffled. The rest are packed without their
    token ids, which are then shuffled in compressed form.
    """
    compressed = split_into_pieces(
        docs, tokenizer_path, end_id, capacity, compress=True
    )
    materialized = materialize_as_table(
        compressed.withColumn("serial", F.monotonically_increasing_id())
    )
    # A row's pieces are emitted consecutively, so `serial - piece` is the same for all of them.
    pieces = materialized.withColumn("copy_id", F.col("serial") - F.col("piece"))
    is_full = F.col("length") == capacity

    layout = pack_pieces(
        pieces.filter(~is_full).select("serial", "doc_id", "piece", "length"), capacity
    )
    placements = materialize_as_table(
        layout.select(
            "serial", (2 * F.col("sequence_id")).alias("sequence_id"), "offset"
        )
    )
    partial_pieces = pieces.filter(~is_full).join(placements, "serial").drop("serial")
    full_pieces = pieces.filter(is_full).withColumn("offset", F.lit(0).cast("long"))
    full_pieces = full_pieces.select(
        2 * F.col("serial") + 1, "ids", F.array(_piece_struct(partial_pieces)["about"])
    )
    sequences = assemble_sequences(partial_pieces).union(full_pieces)
    return sequences.mapInArrow(_decompress_ids, sequences.schema.toNullable())


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs that together cover exactly the pieces in the histogram.

    Each sequence starts with the longest remaining piece, following Fleszar and Hindi (2002), and is filled with the
    combination of other pieces that leaves the least slack. That pattern stays optimal until its pieces run out, so
    all its repeats are planned in one step. Each pattern therefore nearly exhausts some length, which leaves only a
    few patterns per length.
    """
    remaining = Counter(dict(sorted(histogram.items())))
    plan = []
    while remaining:
        longest = next(reversed(remaining))
        remaining[longest] -= 1
        pattern = Counter({longest: 1}) + Counter(
            best_subset_sum(remaining, capacity - longest)
        )
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        plan.append((dict(pattern), repeats))
    return plan


def best_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Pattern:
    """Return the combination of pieces with the largest total length that does not exceed `max_sum`.

    `length_counts` must be in ascending order of length. Reachable sums are tracked in a bitset, where bit `s` is set
    if some pieces add up to `s`. Ties are broken in favour of longer pieces, which saves short ones for later gaps.
    """
    mask = (2 << max_sum) - 1
    reachable, steps = 1, []
    for length, count in length_counts.items():
        if length > max_sum:
            break
        remaining_count = min(count, max_sum // length)
        steps.append((length, remaining_count, reachable))
        # Binary decomposition: groups of 1, 2, 4, ... pieces can form any count.
        group_size = 1
        while remaining_count and reachable != mask:
            group_size = min(group_size, remaining_count)
            reachable |= reachable << (group_size * length) & mask
            remaining_count = remaining_count - group_size
            group_size = group_size * 2

    remaining_sum = reachable.bit_length() - 1
    combination = {}
    for length, available, prev_reachable in reversed(steps):
        if not remaining_sum:
            break
        count = min(available, remaining_sum // length)
        while count and not prev_reachable >> (remaining_sum - count * length) & 1:
            count -= 1
        if count:
            combination[length] = count
            remaining_sum -= count * length
    return combination


def _piece_struct(packed: DataFrame) -> Column:
    return F.struct(
        "offset", pack_other_columns(packed, "sequence_id", "ids").alias("about"), "ids"
    )


def _compress_ids(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Compress each piece's ids into one frame, grouped by byte plane so that unused high bytes compress away."""
    compressor = zstandard.ZstdCompressor(level=1)
    byte_planes = (
        np.frombuffer(ids, np.uint8).reshape(-1, ID_TYPE.itemsize).T
        for ids in pieces["ids"].to_pylist()
    )
    return _replace_ids(
        pieces, [compressor.compress(planes.tobytes()) for planes in byte_planes]
    )


def _decompress_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()

    def decompress_frames(frames: bytes) -> Iterator[bytes]:
        while frames:
            stream = decompressor.decompressobj()
            yield np.frombuffer(stream.decompress(frames), np.uint8).reshape(
                ID_TYPE.itemsize, -1
            ).T.tobytes()
            frames = stream.unused_data

    for batch in batches:
        release_memory()
        for chunk in iter_text_chunks(batch["ids"], _CHUNK_BYTES, CHUNK_ROWS):
            yield _replace_ids(
                batch[chunk],
                [
                    b"".join(decompress_frames(frames))
                    for frames in batch["ids"][chunk].to_pylist()
                ],
            )


def _replace_ids(batch: pa.RecordBatch, ids: list[bytes]) -> pa.RecordBatch:
    return batch.set_column(
        batch.schema.get_field_index("ids"), "ids", pa.array(ids, batch["ids"].type)
    )


def _build_placement_table(plan: list[tuple[Pattern, int]]) -> pa.Table:
    """Build one row per pattern and length, with the rank range it covers and the position of its first piece."""
    rows, next_rank, sequence_id = [], {}, 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in pattern.items():
            first_rank = next_rank.get(length, 1)
            next_rank[length] = first_rank + count * repeats
            rows.append(
                (length, first_rank, next_rank[length], count, sequence_id, offset)
            )
            offset += length * count
        sequence_id += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(list(columns), names=_PLACEMENT_COLUMNS)


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    piece_offsets = np.append(offsets[doc_index] + start, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": from_byte_buffer(ids, piece_offsets * ID_TYPE.itemsize).cast(
                pa.binary()
            ),
        }
    )
