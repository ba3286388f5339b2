"""Test hyperdimensional language profiles against a reference implementation and on held-out texts."""

import zlib
from collections import Counter

import numpy as np
import pytest

from mainsight.llm import queries
from mainsight.llm.language import (
    HypervectorSpace,
    fit_language_profiles,
    with_language,
)
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def reference_vector(space: HypervectorSpace, letters: str) -> np.ndarray:
    vector = np.zeros(space.dimensions)
    for trigram, count in Counter(
        letters[i : i + 3] for i in range(len(letters) - 2)
    ).items():
        bits = space.letter_bits(np.array([ord(letter) for letter in trigram]))
        first, second, third = 2.0 * np.unpackbits(bits, axis=1) - 1
        vector += count.bit_length() * np.roll(first, 2) * np.roll(second, 1) * third
    return vector


def test_text_vector_is_sum_of_bound_trigram_vectors():
    space = HypervectorSpace(128, seed=5)
    expected = reference_vector(space, "\0ab\0ab\0ab\0éz\0")
    assert np.array_equal(
        space.bundle(["Ab, ab 12 AB\nÉz"], np.array([0]))[0], expected
    )


def test_bundle_matches_reference_for_common_and_rare_trigrams():
    # Synthetic texts of random CJK ideographs: a shared passage, then a unique passage that occurs twice.
    rng = np.random.default_rng(0)
    space = HypervectorSpace(128)
    row_indices = np.array([0, 3, 0, 1, 1, 3])
    shared_passage, *unique_passages = (
        "".join(map(chr, rng.integers(0x4E00, 0x9FA5, size)))
        for size in (1500, *[300] * len(row_indices))
    )
    texts = [shared_passage + 2 * passage for passage in unique_passages]
    expected = np.zeros((4, 128))
    for row_index, text in zip(row_indices, texts, strict=True):
        expected[row_index] += reference_vector(space, f"\0{text}\0")
    assert np.array_equal(space.bundle(texts, row_indices), expected)
    assert not space.bundle(["", "12"], np.arange(2)).any()


def test_letter_order_matters():
    stop_vector, pots_vector = HypervectorSpace().bundle(["stop", "pots"], np.arange(2))
    assert abs(stop_vector @ pots_vector) < 0.15 * (stop_vector @ stop_vector)


def test_classifies_unseen_and_edge_case_texts(spark):
    train_rows = [
        (seed, generate_prose(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(15)
    ]
    train_rows += [
        (90, generate_prose(1, 500, "de"), None),
        (91, "123", "digits"),
        (92, None, "en"),
        train_rows[0],
    ]
    profiles = fit_language_profiles(
        with_conflicting_columns(documents(spark, train_rows))
    )
    assert profiles.languages == ("de", "en", "ru")
    assert np.array_equal(
        profiles.prototypes,
        fit_language_profiles(documents(spark, train_rows, partitions=1)).prototypes,
    )

    unseen = [
        (generate_prose(seed, 12, lang), lang)
        for lang in SYLLABLES
        for seed in range(100, 120)
    ]
    unseen += [(generate_prose(7, 200_000, "de").upper(), "de"), unseen[0]]
    unseen += [(text, "und") for text in (None, "", " \n", "12 + 3 = 15 ²", "😀")]
    docs = with_conflicting_columns(
        documents(spark, [(None, text, lang) for text, lang in unseen])
    )
    rows = with_language(docs, profiles).collect()
    assert len(rows) == len(unseen) and all(
        row.lang_pred == row.lang and row["a.b"] == "theirs" for row in rows
    )
    assert all(
        row.score == 0 if row.lang == "und" else 0 < row.score <= 1 for row in rows
    )


def test_ties_are_broken_alphabetically(spark):
    profiles = fit_language_profiles(
        documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    )
    assert profiles.identify(["same words"])[0].tolist() == ["aa"]


def test_handles_empty_training_set_and_empty_input(spark):
    profiles = fit_language_profiles(documents(spark, []))
    assert (
        with_language(documents(spark, [(1, "words")]), profiles).first().lang_pred
        == "und"
    )
    assert with_language(documents(spark, []), profiles).collect() == []


def test_too_many_languages_raises(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_profiles(
            documents(spark, [(i, "text", str(i)) for i in range(5)]), max_languages=2
        )


def test_held_out_accuracy_on_sample_corpus(spark, medium_data):
    ground_truth = dict(
        queries.read_table(spark, medium_data, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = queries.predicted_languages(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == ground_truth[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
