"""End-to-end tests for the corpus pipeline stages, including edge-case and empty inputs. All PII is synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from mainsight.llm.tokenizing import resolve_tokenizer_path
from mainsight.session import materialize_as_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
)

GOOD, JUNK = range(60), range(100, 132)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labelled_ids_df = spark.range(132).filter("id < 30 OR id BETWEEN 100 AND 115")
    labels_df = labelled_ids_df.select(
        F.col("id").alias("doc_id"), (F.col("id") < 30).cast("int").alias("quality")
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [
        (n, generate_prose(n, 150 + n), "en", ["a", "b", None][n % 3]) for n in GOOD
    ] + [(n, generate_low_quality_text(n, 150)) for n in JUNK]
    rows += [
        (200, generate_prose(1, 151)),
        (201, f"{generate_prose(2, 152)} The end."),
        rows[3],
        (None, generate_prose(98, 150)),
    ]
    rows += [
        (202, f"{generate_prose(99, 150)} Mail ann@example.org now."),
        (203, generate_prose(300, 4000)),
    ]
    rows += enumerate(EDGE_CASE_TEXTS[:3], 300)
    docs = with_conflicting_columns(documents(spark, rows))
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_as_table(stage(spark, docs, folder))
        results[name] = docs.collect()
        assert name == "packing" or docs.dtypes == input_dtypes
    sequences = results.pop("packing")
    id_counts = {
        name: Counter(row.doc_id for row in result) for name, result in results.items()
    }

    assert id_counts["quality"] == Counter([*GOOD, 3, 200, 201, 202, 203, None])
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter([*GOOD, 202, 203, None])
    )
    (redacted_row,) = set(results["personal_data"]) - set(results["near_duplicates"])
    assert redacted_row.text.endswith(
        "Mail [EMAIL] now."
    ) and redacted_row.n_chars == len(redacted_row.text)
    words_before, words_after = (
        sum(len(row.text.split()) for row in results[name])
        for name in ("personal_data", "mixing")
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.1)
        and max(id_counts["mixing"].values()) == 2
    )

    chunks_by_doc = defaultdict(dict)
    for sequence in sequences:
        tokens = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(tokens) == sum(chunk.length for chunk in sequence.pieces) <= 2048
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id, chunk.copy_id][chunk.start] = tokens[
                chunk.offset :
            ][: chunk.length]
    tokens_by_doc = {
        key: [token for start in sorted(chunks) for token in chunks[start]]
        for key, chunks in chunks_by_doc.items()
    }
    decode = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json")).decode
    decoded = Counter(
        (doc_id, decode(tokens[:-1]), tokens[-1])
        for (doc_id, _), tokens in tokens_by_doc.items()
    )
    assert decoded == Counter((row.doc_id, row.text, 0) for row in results["mixing"])
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert max(len(sequence.ids) for sequence in sequences) == 4 * 2048


def test_redaction_does_not_require_n_chars_column(spark, folder):
    docs = documents(spark, [(1, "Mail ann@example.org")]).drop("n_chars")
    assert corpus_pipeline.redact_personal_data(spark, docs, folder).collect() == [
        (1, "Mail [EMAIL]", None, None)
    ]


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
