"""Test the license scan against comparing every paragraph with every template. All documents are synthetic."""

import random
import re
from fractions import Fraction
from itertools import pairwise

import duckdb
import pyarrow as pa
import pytest

from mainsight.llm import queries, sql
from mainsight.llm.containment import candidate_pairs, containment_join
from mainsight.llm.license_notices import NOTICES, PHRASES, Template
from mainsight.llm.licenses import scan_licenses
from tests.building import collect_sorted
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

TEMPLATES = PHRASES + NOTICES
COMMENTED_LICENSE = """/* Permission is hereby granted, free of charge, to any ROBOT obtaining
 * a copy of this software and associated documentation files (the "Software"),
 * to deal in the Software without restriction. */"""


def split_words(text: str) -> list[bytes]:
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())


def reference_matches(text: str) -> list[tuple]:
    """Return the (start word offset, template index, containment) of each match."""
    words = split_words(text)
    boundaries = {0}
    matches = []
    word_offset = 0
    for line in [*text.split("\n"), ""]:
        word_offset += len(split_words(line))
        boundaries |= set() if split_words(line) else {word_offset}
    for start, end in pairwise(sorted(boundaries)):
        block_bigrams = set(pairwise(words[start : end + 2]))
        for index, template in enumerate(TEMPLATES):
            template_words = split_words(template.text)
            containment = Fraction(
                len(block_bigrams & set(pairwise(template_words))),
                len(set(pairwise(template_words))),
            )
            exact_matches = (
                words[i : i + len(template_words)] == template_words
                for i in range(start, end)
            )
            if (
                any(exact_matches)
                if template.is_phrase
                else containment >= Fraction(4, 5)
            ):
                matches.append((start, index, float(containment)))
    return matches


def garbled(seed: int) -> str:
    """Generate prose mixed with a few templates, with random word substitutions and line breaks."""
    rng = random.Random(seed)
    words = " ".join(
        f"{template.text} {generate_prose(seed, 3)}"
        for template in rng.sample(PHRASES * 5 + NOTICES, 3)
    ).split()
    separators = rng.choices(
        [" ", "\n * ", "\r\n#\r\n", "--"], [30, 4, 1, 1], k=len(words)
    )
    return "".join(
        (word if rng.random() > 0.08 else "épi") + separator
        for word, separator in zip(words, separators, strict=True)
    )


@pytest.fixture(scope="module")
def texts() -> list:
    special_cases = [
        COMMENTED_LICENSE,
        "ALL\n\nrights\n\nreserved; cc by cc_by",
        "rights reserved, all rights",
        "x all",
        "rights",
    ]
    long_text = f"{generate_prose(1, 60_000)} Released under the MIT License."
    return [
        *special_cases,
        "all rights reservedé",
        long_text,
        *EDGE_CASE_TEXTS,
        *map(garbled, range(150)),
    ]


def make_rank_sets_df(spark, key: str, ranks: list):
    return spark.createDataFrame(
        pa.table(
            {key: range(len(ranks)), "ranks": pa.array(ranks, pa.list_(pa.int32()))}
        )
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_containment_join_matches_brute_force(spark, without_broadcast, threshold):
    rng = random.Random(3)
    blocks, templates = (
        [sorted(rng.sample(range(30), rng.randrange(n))) for _ in range(60)]
        for n in (25, 9)
    )
    containments = {
        (block, template): Fraction(
            len({*block_ranks} & {*template_ranks}), len(template_ranks)
        )
        for block, block_ranks in enumerate(blocks)
        for template, template_ranks in enumerate(templates)
        if template_ranks
    }
    result = containment_join(
        make_rank_sets_df(spark, "block", [*blocks, None]),
        make_rank_sets_df(spark, "template", templates),
        threshold,
    )
    assert_same_rows(
        collect_rows(result),
        [
            (*pair, float(containment))
            for pair, containment in containments.items()
            if containment >= threshold
        ],
    )


def test_length_prefix_and_position_filters_prune_candidates(spark):
    fails_length = [10, 20, 30]
    fails_prefix = [30, 40, 50, 60]
    fails_position = [1, 2, 3, 20, 30]
    passes_all = [20, 21, 22, 23]
    blocks = make_rank_sets_df(
        spark, "block", [fails_length, fails_prefix, fails_position, passes_all]
    )
    candidates = candidate_pairs(
        blocks,
        make_rank_sets_df(spark, "template", [[10, 20, 30, 40, 50]]),
        Fraction(4, 5),
    )
    assert collect_sorted(candidates, "block", "needed") == [(3, 4)]


def test_scan_finds_every_block_meeting_threshold(spark, texts):
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in reference_matches(text or "")
    ]
    assert sum(containment < 1 for *_, containment in expected) > 10
    matches = scan_licenses(documents(spark, enumerate(texts))).matches
    assert_same_rows(
        collect_sorted(matches, "doc_id", "start", "template", "containment"), expected
    )


def test_query_counts_phrase_occurrences_and_adds_labels(spark, tmp_path, texts):
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    result = spark.createDataFrame(queries.license_labels(spark, tmp_path).toArrow())
    assert assert_matches_sql(
        result.drop("labels", "score"), connection, sql.LICENSE_PHRASES
    ) == len(texts)
    matches_per_doc = [reference_matches(text or "") for text in texts]
    labels = [
        ",".join(sorted({TEMPLATES[index].label for _, index, _ in matches}))
        for matches in matches_per_doc
    ]
    scores = [
        max((containment for *_, containment in matches), default=0.0)
        for matches in matches_per_doc
    ]
    assert_same_rows(
        collect_sorted(result, "doc_id", "labels", "score"),
        zip(range(len(texts)), labels, scores, strict=True),
    )
    assert (
        labels[:7] == ["mit", "cc-by,reserved", "", "", "", "", "mit"]
        and 0.8 < scores[0] < 1
    )


def test_scans_rows_independently_with_duplicates_null_ids_and_conflicting_columns(
    spark,
):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, "CC BY"), (1, "CC BY"), (1, "none"), (None, "cc by, cc by")]
        )
    )
    actual = collect_sorted(
        scan_licenses(docs).summary(), "doc_id", "n_places", "labels"
    )
    assert actual == [
        (1, 0, []),
        (1, 1, ["cc-by"]),
        (1, 1, ["cc-by"]),
        (None, 2, ["cc-by"]),
    ]


def test_empty_input_returns_no_rows_and_single_word_template_raises(spark):
    assert scan_licenses(documents(spark, [])).summary().isEmpty()
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [Template("mit", "MIT")])
