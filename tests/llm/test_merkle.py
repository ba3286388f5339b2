"""Test Merkle trees against a reference implementation, along with tree similarity and edit detection."""

import hashlib

import pytest
from pyspark.sql import functions as F

from mainsight.llm.merkle import (
    tree_similarity,
    locate_edits,
    merkle_tree,
    with_fingerprint,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    has_no_python_udfs,
    generate_prose,
    with_conflicting_columns,
)


def reference_merkle_root(text: str | None) -> str:
    def sha(content: str) -> str:
        return hashlib.sha256(content.encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sections[-1].append(f"{sha(line)[:32]}{len(line)}")
        if not line.strip(" \t\r") or sha(line)[0] in "01":
            sections.append([])
    return sha(
        " ".join(
            [
                "root",
                *(sha(" ".join(["section", *leaves])) for leaves in sections if leaves),
            ]
        )
    )


def test_roots_are_equal_iff_texts_are_equal(spark):
    many_lines = "\n".join(map(str, range(200_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n",
        "\nx",
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb",
        generate_prose(1, 3000),
        many_lines,
    ]
    trees = with_fingerprint(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    )
    rows = trees.select("text", "fingerprint.root").collect()
    assert len(rows) == len(texts) and all(
        row.root == reference_merkle_root(row.text) for row in rows
    )
    assert len({row.root for row in rows}) == len({text or "" for text in texts})
    assert has_no_python_udfs(trees)
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_similarity_is_length_weighted_fraction_of_shared_paragraphs(spark):
    cases = [
        ("abc\nd", "abc\nd", 1.0),
        ("abc\nd", "abc\nefg", 8 / 14),
        ("a\nb", "b\na\na", 1.0),
        ("a", "b", 0.0),
    ]
    pairs = spark.createDataFrame(
        [*cases, (None, "", 1.0)], "one string, other string, expected double"
    )
    result = pairs.select(
        "expected",
        tree_similarity(merkle_tree(F.col("one")), merkle_tree(F.col("other"))),
    )
    assert all(
        similarity == pytest.approx(expected)
        for expected, similarity in result.collect()
    )


def test_edit_in_long_paragraph_reduces_similarity_proportionally(spark):
    text, unrelated_text = (
        " ".join(generate_prose(seed, 600).split()) for seed in (1, 2)
    )
    third = len(text) // 3
    cases = [
        (f"Once more: {text}", 0.9, 0.999),
        (text[:-third] + unrelated_text[:third], 0.6, 0.7),
        (unrelated_text, 0.0, 0.05),
    ]
    pairs = spark.createDataFrame(cases, "edited string, least double, most double")
    result = pairs.select(
        "least",
        tree_similarity(merkle_tree(F.lit(text)), merkle_tree(F.col("edited"))),
        "most",
    )
    assert all(
        lower <= similarity <= upper for lower, similarity, upper in result.collect()
    )


def test_locate_edits_finds_changed_paragraphs_in_differing_branches(spark):
    lines = [f"paragraph {i}" for i in range(200)]
    edited_lines = [*lines[:20], "inserted", *lines[20:150], "rewritten", *lines[151:]]
    old_df = with_fingerprint(
        documents(spark, [(1, "\n".join(lines)), (2, "same"), (3, "gone"), (3, "gone")])
    )
    new_df = with_fingerprint(
        documents(
            spark,
            [(1, "\n".join(edited_lines)), (2, "same"), (4, None), (None, "no id")],
        )
    )
    edits = locate_edits(old_df, new_df).collect()
    actual = sorted(
        (row.doc_id, row.version, index) for row in edits for index in row.paragraphs
    )
    assert actual == [
        (1, "new", 20),
        (1, "new", 151),
        (1, "old", 150),
        (3, "old", 0),
        (4, "new", 0),
    ]
    assert sum(row.n_paragraphs for row in edits if row.version == "old") < 60
