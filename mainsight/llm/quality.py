"""Score document quality by weighted k-nearest-neighbour voting in a latent semantic analysis (LSA) space.

Each word contributes two terms: its hash and its form, which encodes its character classes and repetition level.
Hashes capture the topic; forms detect all-caps text, symbol noise, navigation menus and repeated text in any language.
The latent space is a truncated SVD of the labelled documents' TF-IDF matrix. Their vectors are broadcast, and
documents are compared against all of them in blocks.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.llm.distribution import bounded_sample
from mainsight.llm.expressions import text_or_empty, with_struct_fields
from mainsight.llm.tasks import (
    Words,
    to_byte_buffer,
    ship_library,
    iter_text_chunks,
    to_list_array,
    to_matrix,
)
from mainsight.operators.core.selection import keep_first

# Bit flags for a word's character classes. Unlisted bytes, including all non-ASCII bytes, count as lowercase.
_CAPITAL, _INITIAL, _SMALL, _DIGIT, _PUNCTUATION, _EXCLAMATION, _SYMBOL = (
    1 << bit for bit in range(7)
)
_CHAR_CLASSES = {
    string.punctuation: _SYMBOL,
    ".,;:'\"()-": _PUNCTUATION,
    "!?": _EXCLAMATION,
    string.digits: _DIGIT,
    string.ascii_uppercase: _CAPITAL,
}
_SHAPES, _DEGREES_OF_REPETITION = 2 * _SYMBOL, 4
_FORM_TERMS = _SHAPES * _DEGREES_OF_REPETITION
_WORD_TERMS = 512
N_TERMS = _FORM_TERMS + _WORD_TERMS

_CHUNK_BYTES = 2 << 20
_CHUNK_ROWS = 1024
_ROWS_PER_BLOCK = 128
# Cosine similarities within this tolerance are ties, because rounding depends on a row's position in its block.
_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class QualityModel:
    """A projection from term frequencies to the latent space, and the unit vectors of the labelled examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    sharpness: float

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalize_rows(term_frequencies(texts) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of label 1 among each vector's k nearest neighbours, including ties."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        kth_index = -min(self.n_neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
        rows, neighbours = np.nonzero(
            similarities > np.maximum(kth_similarity - _TIE_TOLERANCE, 0)
        )
        weights = (
            similarities[rows, neighbours] / similarities.max(axis=1)[rows]
        ) ** self.sharpness
        positive_weights = np.bincount(
            rows, weights * self.labels[neighbours], len(vectors)
        )
        return (
            positive_weights
            / np.maximum(np.bincount(rows, weights, len(vectors)), _TIE_TOLERANCE)
        ).round(9)

    def score(self, texts: pa.Array) -> np.ndarray:
        vectors = np.concatenate(
            [
                self.embed(texts[chunk])
                for chunk in iter_text_chunks(texts, _CHUNK_BYTES, _CHUNK_ROWS)
            ]
        )
        blocks = np.split(
            vectors, range(_ROWS_PER_BLOCK, len(vectors), _ROWS_PER_BLOCK)
        )
        return np.concatenate([self.vote(block) for block in blocks])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4096,
    dimensions: int = 48,
    n_neighbours: int = 15,
    sharpness: float = 16,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on at most `max_examples` documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Only that sample is collected to the driver, at 4 kB per example, and it also bounds the model size. Each vote is
    weighted by cosine similarity to the power `sharpness`, so one close example of a rare type of low-quality text
    outweighs many distant ones. Labels that are null or match no document are ignored. For duplicate ids, the lowest
    label and the first text in code point order are used.
    """
    ship_library(docs.sparkSession)
    label = F.min("quality").cast("int").alias("label")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(label)
    )
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_examples,
        "doc_id",
        seed,
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES, _CHUNK_ROWS):
                terms = to_list_array(term_frequencies(batch["text"][chunk]))
                yield batch[chunk].drop_columns("text").append_column("terms", terms)

    examples = (
        keep_first(texts, ["doc_id"], ["text"])
        .select(F.col("doc_id").cast("long"), "label", text_or_empty().alias("text"))
        .mapInArrow(count_terms, "doc_id long, label int, terms array<float>")
        .toArrow()
        .sort_by("doc_id")
    )
    term_matrix = to_matrix(examples["terms"], N_TERMS)
    projection = _fit_lsa_projection(term_matrix, dimensions)
    vectors = _normalize_rows(term_matrix @ projection)
    return QualityModel(
        projection, vectors, examples["label"].to_numpy(), n_neighbours, sharpness
    )


def with_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add `output_col`, a quality score from 0 to 1 that is higher where label 1 is more likely.

    A null text or one without words has no neighbours and scores 0. A model without examples scores every text 0.5.
    Identical texts get the same score. Reads only `text` and does not shuffle.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts))

    return with_struct_fields(docs, F.struct(score(text_or_empty()).alias(output_col)))


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return the square roots of `N_TERMS` term counts per text, so text length does not affect vector direction."""
    words = Words.of(texts)
    form_terms = _word_shapes(words.vocabulary)[
        words.codes
    ] + _SHAPES * _repetition_levels(words)
    word_terms = _FORM_TERMS + (words.hashes() % _WORD_TERMS).astype(np.int64)
    row_offsets = words.owners * N_TERMS
    counts = np.bincount(
        np.concatenate([row_offsets + form_terms, row_offsets + word_terms]),
        minlength=len(texts) * N_TERMS,
    )
    return np.sqrt(counts.reshape(len(texts), N_TERMS), dtype=np.float32)


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Return a bitmask of the character classes in each word."""
    class_by_byte = np.full(256, _SMALL, np.uint8)
    for characters, char_class in _CHAR_CLASSES.items():
        class_by_byte[list(characters.encode())] = char_class
    content, offsets = to_byte_buffer(vocabulary)
    classes = class_by_byte[content]
    starts = offsets[:-1]
    classes[starts[classes[starts] == _CAPITAL]] = _INITIAL
    return np.bitwise_or.reduceat(classes, starts)


def _repetition_levels(words: Words) -> np.ndarray:
    """Return each word's repetition level in its text: 0 new, 1 repeated word, 2 repeated bigram, 3 consecutive repeat."""
    codes, word_seen = _factorize(words.owners * len(words.vocabulary) + words.codes)
    prev_codes = np.append(-1, codes)[:-1]
    _, bigram_seen = _factorize(prev_codes * len(codes) + codes)
    return np.where(codes == prev_codes, 3, word_seen.astype(np.int64) + bigram_seen)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes for the keys in order of first appearance, and a mask of the keys already seen."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
    return codes, codes <= np.maximum.accumulate(np.append(-1, codes))[:-1]


def _fit_lsa_projection(term_matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return one matrix that applies IDF weighting and projects onto the leading right singular vectors."""
    idf = 1 + np.log(
        (1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0))
    )
    tfidf = _normalize_rows(term_matrix * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    return idf[:, None] * (eigenvectors * (eigenvalues > 1e-9))[:, -dimensions:]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-9)
