"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram vector is the element-wise product of its letter vectors,
each rotated by its position, and a text vector is the sum of its trigram vectors. A language's prototype is the sum of
its text vectors, and a text is assigned the language whose prototype has the highest cosine similarity. All sums are
integers, so the results do not depend on partitioning.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.llm.expressions import text_or_empty, with_struct_fields
from mainsight.llm.tasks import (
    iter_key_slices,
    mix64,
    ship_library,
    iter_text_chunks,
    to_list_array,
)

UNDETERMINED = "und"

_GRAM, _LETTER_BITS = 3, 21
_SEPARATOR = 0
_CHUNK_BYTES = 1 << 20
_CHUNK_ROWS = 512
_GRAMS_PER_BLOCK = 1024
# Fixed and per-row cost of a trigram in a matrix product, relative to adding it directly to a single row.
_BINDING_COST, _ROW_COST = 3, 1 / 6


@dataclass(frozen=True)
class HypervectorSpace:
    """Generates letter and trigram vectors deterministically from the seed, so no lookup table is stored."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 64:
            raise ValueError(
                "The number of dimensions must be a positive multiple of 64."
            )

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return bit-packed letter vectors, eight dimensions per byte. A set bit is +1 and a clear bit is -1."""
        letter_seeds = mix64(
            code_points.astype(np.uint64) + np.uint64((self.seed + 1) << _LETTER_BITS)
        )
        return mix64(
            letter_seeds[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        ).view(np.uint8)

    def binder(self, grams: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps indices into `grams` to the unpacked bits of those trigrams' vectors.

        Each element of `grams` packs three code points into one integer. The product of three signs is the XOR of
        their bits, so binding operates directly on the packed letter vectors.
        """
        code_points = [
            grams >> (position * _LETTER_BITS) & (2**_LETTER_BITS - 1)
            for position in range(_GRAM)
        ]
        alphabet, letter_ids = np.unique(
            np.concatenate(code_points), return_inverse=True
        )
        bits, letter_ids = self.letter_bits(alphabet), letter_ids.reshape(
            _GRAM, len(grams)
        )
        rotated = [
            bits >> position | np.roll(bits, 1, axis=1) << (8 - position)
            for position in range(_GRAM)
        ]

        def bind(indices: np.ndarray) -> np.ndarray:
            factors = (
                table[ids[indices]]
                for table, ids in zip(rotated, letter_ids, strict=True)
            )
            return np.unpackbits(reduce(xor, factors), axis=1)

        return bind

    def bundle(self, texts: list[str], rows: np.ndarray) -> np.ndarray:
        """Encode the texts and sum them into a matrix, adding the vector of text `i` to row `rows[i]`.

        Trigrams are weighted by the log of their frequency in the text, so that one repeated word cannot dominate.
        Common trigrams are bound once and added to all rows by matrix multiplication; rare ones are added only to the
        rows they occur in. Both paths give the same sums, and run time is linear in the input for any alphabet size.
        """
        grams, counts = zip(
            *(np.unique(_extract_trigrams(text), return_counts=True) for text in texts),
            strict=True,
        )
        row_ids = np.repeat(rows, [len(text_grams) for text_grams in grams])
        unique_grams, gram_ids = np.unique(np.concatenate(grams), return_inverse=True)
        _, weights = np.frexp(np.concatenate(counts))
        bind = self.binder(unique_grams)
        n_rows = rows.max() + 1
        is_common = (
            np.bincount(gram_ids, weights) > _BINDING_COST + _ROW_COST * n_rows
        )[gram_ids]

        bit_counts = np.zeros((n_rows, self.dimensions))
        for accumulate, mask in (
            (_accumulate_common_trigrams, is_common),
            (_accumulate_rare_trigrams, ~is_common),
        ):
            accumulate(bit_counts, bind, row_ids[mask], gram_ids[mask], weights[mask])
        return 2 * bit_counts - np.bincount(row_ids, weights, n_rows)[:, None]


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, sorted by language name."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its cosine similarity to that language's prototype."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        vectors = self.space.bundle(texts, np.arange(len(texts)))
        norms = np.linalg.norm(vectors, axis=1)
        norm_products = np.outer(
            np.maximum(norms, 1), np.linalg.norm(self.prototypes, axis=1)
        )
        similarities = vectors @ self.prototypes.T / norm_products
        predictions = np.array(self.languages)[similarities.argmax(axis=1)]
        return np.where(norms > 0, predictions, UNDETERMINED), similarities.max(
            axis=1
        ).clip(0, 1)


def fit_language_profiles(
    docs: DataFrame,
    space: HypervectorSpace = HypervectorSpace(),
    max_languages: int = 8192,
) -> LanguageProfiles:
    """Fit one prototype per non-null `lang`. Languages whose texts contain no letters are dropped.

    Each task emits one partial sum per language, regardless of its row count. `max_languages` limits the size of the
    model, which is broadcast and takes eight bytes per language and dimension; exceeding it raises `ValueError`.
    """
    ship_library(docs.sparkSession)

    def bundle_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for rows in iter_text_chunks(
                batch["text"], 4 * _CHUNK_BYTES, 4 * _CHUNK_ROWS
            ):
                encoded = batch["lang"][rows].dictionary_encode()
                bundles = space.bundle(
                    batch["text"][rows].to_pylist(),
                    encoded.indices.to_numpy().astype(np.int64),
                )
                for language, vector in zip(
                    encoded.dictionary.to_pylist(), bundles, strict=True
                ):
                    sums[language] += vector.astype(np.int64)
            if len(sums) > max_languages:
                # Stop early: the partial sums are already enough to fail the `max_languages` check below.
                break
        if sums:
            yield pa.record_batch(
                {
                    "lang": list(sums),
                    "vector": to_list_array(np.stack(list(sums.values()))),
                }
            )

    labeled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    partial_sums = labeled.mapInArrow(
        bundle_by_language, "lang string, vector array<long>"
    )
    totals = (
        partial_sums.select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    totals_table = totals.limit((max_languages + 1) * space.dimensions).toArrow()
    if len(totals_table) > max_languages * space.dimensions:
        raise ValueError(f"`lang` has more than {max_languages} values.")
    totals_table = totals_table.sort_by([("lang", "ascending"), ("pos", "ascending")])
    prototypes = (
        totals_table["total"].to_numpy().reshape(-1, space.dimensions).astype(float)
    )
    is_nonzero = prototypes.any(axis=1)
    return LanguageProfiles(
        space,
        tuple(totals_table["lang"].unique().filter(is_nonzero).to_pylist()),
        prototypes[is_nonzero],
    )


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and `score`, the cosine similarity (0 to 1) to the predicted language's prototype.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if `profiles` has no languages.
    Ties go to the language whose name sorts first. Only `text` is read, and no shuffle is required.
    """
    ship_library(docs.sparkSession)
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, _CHUNK_BYTES, _CHUNK_ROWS)
        languages, scores = zip(
            *(profiles_bc.value.identify(texts[rows].to_pylist()) for rows in chunks),
            strict=True,
        )
        return pa.StructArray.from_arrays(
            [np.concatenate(languages), np.concatenate(scores)], ["lang_pred", "score"]
        )

    return with_struct_fields(docs, identify(text_or_empty()))


def _accumulate_common_trigrams(
    sums: np.ndarray,
    bind: Callable,
    owners: np.ndarray,
    grams: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add weighted trigram bits to rows `owners` of `sums`, using one matrix product per block of distinct trigrams."""
    is_present = np.bincount(grams) > 0
    unique_grams = np.flatnonzero(is_present)
    block_ids, columns = np.divmod((np.cumsum(is_present) - 1)[grams], _GRAMS_PER_BLOCK)
    for block_id, start in enumerate(range(0, len(unique_grams), _GRAMS_PER_BLOCK)):
        bits = bind(unique_grams[start : start + _GRAMS_PER_BLOCK]).astype(np.float32)
        in_block = block_ids == block_id
        counts = np.bincount(
            owners[in_block] * len(bits) + columns[in_block],
            weights[in_block],
            len(sums) * len(bits),
        )
        sums += counts.astype(np.float32).reshape(len(sums), len(bits)) @ bits


def _accumulate_rare_trigrams(
    sums: np.ndarray,
    bind: Callable,
    owners: np.ndarray,
    grams: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add weighted trigram bits to rows `owners` of `sums`, in chunks small enough to avoid uint8 overflow."""
    owners = np.repeat(owners, weights)
    grams = np.repeat(grams, weights)
    chunk_size = np.iinfo(np.uint8).max
    for run in iter_key_slices(owners):
        for start in range(run.start, run.stop, chunk_size):
            sums[owners[start]] += bind(
                grams[start : min(start + chunk_size, run.stop)]
            ).sum(axis=0, dtype=np.uint8)


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase letter, or to `_SEPARATOR` for non-letters."""
    table = np.full(sys.maxunicode + 1, _SEPARATOR, np.int32)
    letters = list(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table


def _extract_trigrams(text: str) -> np.ndarray:
    """Return a text's packed trigrams, after padding both ends and collapsing non-letter runs to one separator."""
    letters = _build_letter_table()[
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    ]
    keep = letters != _SEPARATOR
    keep[1:] |= letters[:-1] != _SEPARATOR
    keep[0] = True
    letters = letters[keep].astype(np.int64)
    return (
        letters[:-2] << (2 * _LETTER_BITS) | letters[1:-1] << _LETTER_BITS | letters[2:]
    )
