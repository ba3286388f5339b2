"""End-to-end tests for the corpus queries against reference implementations. All texts and PII are synthetic."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from mainsight.llm import queries
from mainsight.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_personal_data import reference_spans

PII_TEXT = "😀 +1 202 555 0143, 10.0.0.1, b@example.org, a@example.org, 4111111111111111, password=4fe1c093f22d3955ea"
TEXTS = [
    PII_TEXT,
    *EDGE_CASE_TEXTS,
    generate_prose(0, 1500),
    *(generate_prose(n, 20 + n % 70) for n in range(400)),
    *["Page not found"] * 65,
]
ROWS = [
    (7 * n - 50, text, "en", ["a", "b", "b", "b", "c", "c", None][n % 7])
    for n, text in enumerate(TEXTS)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(documents(spark, ROWS)).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    return corpus_dir


def reference_token_ids(tokenizer_file: str, end_id: int) -> dict[int, np.ndarray]:
    encode = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file)).encode
    return {
        row[0]: np.array(
            [*encode(row[1] or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        for row in ROWS
    }


def test_stored_token_ids(spark, folder):
    ids_by_doc = reference_token_ids("word_bpe_49k.json", 1)
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(starts), len(ids), zlib.crc32(ids))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert sorted(queries.stored_token_ids(spark, folder).collect()) == expected


def test_balanced_shards(spark, folder):
    rows = sorted(queries.balanced_shards(spark, folder).collect())
    contents = [(t or "").encode() for t in TEXTS]
    assert [row[1:4] for row in rows] == [
        (len(content) + 1, zlib.crc32(content), "bytes") for content in contents
    ]
    assert len(
        {(content, row.shard) for content, row in zip(contents, rows, strict=True)}
    ) == len(set(contents))
    shards = [[row for row in rows if row.shard == shard] for shard in range(8)]
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards
    )
    shard_sizes = [sum(row.size for row in shard_rows) for shard_rows in shards]
    assert np.ptp(shard_sizes) < 0.03 * np.mean(shard_sizes) and {
        row.grown_shard for row in rows
    } == {None}


def test_packed_sequences(spark, folder):
    rows = queries.packed_sequences(spark, folder).collect()
    expected = []
    sequence_lengths = defaultdict(int)
    for doc_id, ids in reference_token_ids("byte_bpe_50k.json", 0).items():
        for chunk_index, end in enumerate(
            range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)
        ):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert sorted(row[:5] for row in rows) == expected
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048 and len(sequence_lengths) == -(
        -sum(sequence_lengths.values()) // 2048
    )


def test_source_mix(spark, folder):
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in TEXTS]
    source_totals = Counter()
    sampled_totals = Counter()
    for size, (*_, source) in zip(sizes, ROWS, strict=True):
        source_totals[source] += size
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    low = 0.0
    high = 1e9
    for _ in range(100):
        mid = (low + high) / 2
        targets = {
            source: min(mid * weight, 2 * source_totals[source])
            for source, weight in weights.items()
        }
        low, high = (
            (mid, high) if sum(targets.values()) < 1.5 * sum(sizes) else (low, mid)
        )
    for row, size, (*_, source) in zip(
        sorted(queries.source_mix(spark, folder).collect()), sizes, ROWS, strict=True
    ):
        assert (row.size, row.source_size, row.target) == (
            size,
            source_totals[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, size, 2 * size)
        sampled_totals[source] += row.taken
    assert all(
        abs(sampled_totals[source] - targets[source]) <= max(sizes) / 2
        for source in weights
    )


def test_personal_data_spans(spark, folder):
    rows = sorted(queries.personal_data_spans(spark, folder).collect())
    kinds = ["email", "ip", "card", "phone"]
    for row, text in zip(rows, TEXTS, strict=True):
        spans = sorted(
            reference_spans(text or ""),
            key=lambda span: (kinds.index(span[0]), span[1]),
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in kinds
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans == serialized_spans + (
            f",secret:{len(text) - 18}:{len(text)}" if text == PII_TEXT else ""
        )
