"""Tests that per-word encoding matches the reference tokenizer and that the token store round-trips its data."""

import json
from itertools import accumulate, pairwise
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mainsight.llm.token_store import (
    read_token_store,
    train_dictionary,
    write_token_store,
)
from mainsight.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sSaZ1é日\u00a0\u0085\u2003\u3000\u0301\x1c😀Σ",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["unused", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = TextEncoder(resolve_tokenizer_path(name), 1, max_words=20)
    assert encoder.by_word

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
            | st.text(),
            max_size=4,
        )
    )
    def check_encodings_match(texts):
        assert encode_texts(encoder, texts) == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]

    check_encodings_match()


def test_simple_words_bypass_regexes_and_get_same_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    encoder = TextEncoder(resolve_tokenizer_path(WORD_BPE), 1)
    texts = [
        f"{char} Re{char}\n{char}st a{char}{char}b{char}\u0338"
        for char in map(chr, range(0x180))
    ]
    assert encode_texts(encoder, texts) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]

    encoder._tokenizer = tokenizer_spy = Mock(wraps=tokenizer)
    encode_texts(encoder, ["Über die\nStraße zum Café führen??? 42"])
    assert [
        call.args[0] for call in tokenizer_spy.encode_batch_fast.call_args_list
    ] == [["???", " 42"]]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "other.json").write_text(json.dumps(config))
    text = "One, two.\nThree"
    assert encode_texts(TextEncoder(str(path), 0), [text]) == [
        [*Tokenizer.from_file(str(path)).encode(text).ids, 0]
    ]


def test_store_round_trips_all_rows_in_doc_id_order(spark, tmp_path, many_partitions):
    rows = [(7 * i - 50, generate_prose(i, 5 + i)) for i in range(120)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 5000),
        (2**62, generate_prose(1, 150_000)),
        (None, "no id"),
        (900, "twice"),
        (900, "twice"),
    ]
    store_dir = str(tmp_path / "a store")
    docs = with_conflicting_columns(documents(spark, rows))
    manifest = write_token_store(
        docs, store_dir, resolve_tokenizer_path(WORD_BPE), end_id=1
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    stored_rows = sorted(
        read_token_store(spark, store_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert [*(row.start for row in stored_rows), manifest.n_tokens] == list(
        accumulate(map(len, expected), initial=0)
    )
    assert len(manifest.file_starts) > 1

    # Decompressing the data files directly, in manifest order, yields the full token ID stream.
    dictionary = zstandard.ZstdCompressionDict(
        next(Path(store_dir).glob("dictionary-*.bin")).read_bytes()
    )
    frames = b"".join(
        Path(store_dir, name).read_bytes() for name in manifest.file_starts
    )
    stream = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(frames, read_across_frames=True)
        .readall()
    )
    assert np.frombuffer(stream, manifest.id_type).tolist() == [
        token for ids in expected for token in ids
    ]

    (filtered_row,) = read_token_store(
        spark, store_dir, where=F.col("doc_id") == 20
    ).collect()
    assert filtered_row in stored_rows and filtered_row.doc_id == 20


def test_store_allows_empty_input_and_rejects_overwrite_and_corruption(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    write_token_store(
        documents(spark, []), store_dir, resolve_tokenizer_path(WORD_BPE), end_id=1
    )
    assert read_token_store(spark, store_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, []), store_dir, resolve_tokenizer_path(WORD_BPE), end_id=1
        )
    # Deliberately corrupt the compression dictionary.
    next(Path(store_dir).glob("dictionary-*.bin")).write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="hash"):
        read_token_store(spark, store_dir)


def test_preserves_token_ids_wider_than_16_bits(spark, tmp_path):
    write_token_store(
        documents(spark, [(1, "")]),
        str(tmp_path / "wide"),
        resolve_tokenizer_path(WORD_BPE),
        end_id=70_000,
    )
    assert np.frombuffer(
        read_token_store(spark, str(tmp_path / "wide")).first().ids, "<u4"
    ).tolist() == [70_000]


def test_dictionary_improves_compression_of_unseen_short_documents():
    texts = [generate_prose(seed, 30) for seed in range(600)]
    samples = [
        np.array(ids, "<u2").tobytes()
        for ids in encode_texts(TextEncoder(resolve_tokenizer_path(WORD_BPE), 1), texts)
    ]
    compressor = zstandard.ZstdCompressor(
        3, zstandard.ZstdCompressionDict(train_dictionary(samples[:500], 8192))
    )
    size_with_dict, size_without_dict = (
        sum(len(compress(ids)) for ids in samples[500:])
        for compress in (compressor.compress, zstandard.compress)
    )
    assert size_with_dict < 0.85 * size_without_dict
