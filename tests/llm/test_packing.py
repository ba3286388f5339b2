"""Test minimum bin slack packing against brute force, and packed sequences against the documents' token ids."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mainsight.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    best_subset_sum,
    pack_pieces,
    plan_sequences,
)
from mainsight.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=5),
    st.integers(0, 60),
)
def test_best_subset_sum_is_optimal(histogram, capacity):
    histogram = dict(sorted(histogram.items()))
    subset_sums = (
        np.dot(counts, list(histogram))
        for counts in product(*(range(count + 1) for count in histogram.values()))
    )
    best_subset = best_subset_sum(histogram, capacity)
    assert all(count <= histogram[length] for length, count in best_subset.items())
    assert sum(length * count for length, count in best_subset.items()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_plan_uses_fewer_sequences_than_best_fit():
    assert plan_sequences({3: 2, 2: 4}, 7) == [({3: 1, 2: 2}, 2)]


def test_plan_for_billions_of_pieces_is_compact_complete_and_near_optimal():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**9 // (20 + length)) + 1 for length in range(1, 257)
    }
    plan = plan_sequences(histogram, 256)
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert sum(length * count for length, count in pattern.items()) <= 256
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 4 * 256
    assert (
        sum(repeats for _, repeats in plan)
        < 1.01 * sum(length * n for length, n in histogram.items()) / 256
    )


def test_packed_sequences_preserve_all_document_tokens(spark, many_partitions):
    rows = [(i, generate_prose(i, i)) for i in range(60)] + list(
        enumerate(EDGE_CASE_TEXTS, 100)
    )
    rows += [
        (200, generate_prose(0, 20_000)),
        (None, "no id"),
        (201, " a" * 63),
        (202, " a" * 64),
        (203, " a" * 127),
    ]
    rows += [(300, "a repeated row")] * 40
    docs = with_conflicting_columns(documents(spark, rows))
    packed = pack_pieces(
        split_into_pieces(
            docs, resolve_tokenizer_path(BYTE_BPE_FILE), end_id=0, capacity=64
        ),
        64,
    )
    pieces = packed.collect()
    assembled = assemble_sequences(packed).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }

    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(range(len(ids) % 64 or 64, len(ids) + 1, 64)):
            expected[doc_id, piece, max(end - 64, 0), *ids[max(end - 64, 0) : end]] += 1
    actual = Counter(
        (p.doc_id, p.piece, p.start, *sequences[p.sequence_id][p.offset :][: p.length])
        for p in pieces
    )
    assert actual == expected

    pieces_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        pieces_by_sequence[piece.sequence_id].append(piece)
    assert sorted(pieces_by_sequence) == list(range(len(pieces_by_sequence)))
    for sequence_pieces in pieces_by_sequence.values():
        *starts, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert starts == [piece.offset for piece in sequence_pieces] and total <= 64
    assert len(pieces_by_sequence) <= sum(piece.length for piece in pieces) / 64 + 2


def test_packing_preserves_extra_columns_and_is_independent_of_partitioning(spark):
    pieces = spark.range(300).select(
        F.col("id").alias("doc_id"),
        F.lit(0).alias("piece"),
        (F.col("id") % 9 + 1).alias("length"),
        *(
            F.lit("theirs").alias(name)
            for name in ("rank", "row", "offset", "first_rank")
        ),
    )
    single_partition_rows, multi_partition_rows = (
        sorted(pack_pieces(pieces.repartition(n_partitions), 16).collect())
        for n_partitions in (1, 5)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and single_partition_rows[0].rank == single_partition_rows[0].row == "theirs"
        and isinstance(single_partition_rows[0].offset, int)
    )
    with pytest.raises(ValueError, match="length"):
        pack_pieces(pieces, 8)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                documents(spark, []), resolve_tokenizer_path(BYTE_BPE_FILE), 0, 64
            ),
            64,
        ).collect()
        == []
    )
