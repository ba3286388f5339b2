"""License scanning: find paragraphs that contain a known notice, even if reworded, rewrapped or in code comments.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A token is a word bigram, so a
paragraph cannot match a notice on vocabulary alone. A block is a paragraph, delimited by a line without words. It also
overlaps the first few words that follow it, so that phrases spanning a paragraph break are still found.

Texts are read once and never shuffled. That pass keeps only tokens that occur in a template, since no others can match.
Their frequencies across all blocks determine the token order for the exact join in `containment`. Phrases go through
the same join, and their word order is then verified in the candidate blocks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainsight.llm.containment import containment_join
from mainsight.llm.expressions import (
    numeric_array_literal,
    text_or_empty,
    with_struct_fields,
)
from mainsight.llm.license_notices import NOTICES, PHRASES, Template
from mainsight.llm.tasks import (
    from_byte_buffer,
    to_byte_buffer,
    ship_library,
    iter_text_chunks,
)
from mainsight.operators.core.lookup import lookup
from mainsight.session import materialize_as_table

# Limits the size of the broadcast token dictionary, which depends only on the templates.
MAX_TEMPLATE_BYTES = 16 << 20

_CHUNK_BYTES, _CHUNK_ROWS = 2 << 20, 4096
# Maps word bytes to their lowercase form and separator bytes to 0.
_WORD_BYTE_TABLE = np.frombuffer(
    bytes(byte * (byte > 127 or chr(byte).isalnum()) for byte in range(256)).lower(),
    np.uint8,
)
_BLOCKS_SCHEMA = (
    "array<struct<start: long, end: long, tokens: array<int>, positions: array<long>>>"
)


@dataclass(frozen=True)
class LicenseScan:
    """The result of a license scan.

    `documents` has `row`, `doc_id` and `n_words` for every input row. `matches` has one row per matching block and
    template: `row`, `doc_id`, the block's word range [`start`, `end`), the `template` index, its `label` and the
    `containment` score. For phrases, `places` lists the word positions where the phrase starts; otherwise it is null.
    """

    documents: DataFrame
    matches: DataFrame

    def summary(self) -> DataFrame:
        """Aggregate the matches into one row per document.

        Returns `doc_id`, `n_words`, `n_places`, `first_place`, `last_place`, `phrase_labels`, `labels` and `score`.
        Labels are distinct and sorted, and the score is the maximum containment. Documents without a match get empty
        labels and a score of 0. `first_place` and `last_place` are null if no phrase matched.
        """
        is_phrase = F.col("places").isNotNull()
        match_stats = self.matches.groupBy("row").agg(
            F.sum(F.array_size("places")).alias("n_places"),
            F.min(F.array_min("places")).alias("first_place"),
            F.max(F.array_max("places")).alias("last_place"),
            F.collect_set(F.when(is_phrase, F.col("label"))).alias("phrase_labels"),
            F.collect_set("label").alias("labels"),
            F.max("containment").alias("score"),
        )
        labels = {
            name: F.sort_array(F.coalesce(name, F.array()))
            for name in ("phrase_labels", "labels")
        }
        doc_stats = self.documents.join(match_stats, "row", "left").drop("row")
        return doc_stats.fillna(0, ["n_places", "score"]).withColumns(labels)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    threshold: Fraction = Fraction(4, 5),
) -> LicenseScan:
    """Find every block that contains at least the fraction `threshold` of a template's distinct tokens.

    Null or empty texts have no words and no matches, and a paragraph is one block regardless of its length. Each row
    is scanned independently, even if its id is null or duplicated. Tied templates all match. Other columns are
    ignored, and empty input returns empty results.
    """
    spark = docs.sparkSession
    dictionary = _Dictionary.of(templates)
    ship_library(spark)
    dictionary_bc = spark.sparkContext.broadcast(dictionary)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_chunks(batch["text"], _CHUNK_BYTES, _CHUNK_ROWS):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        **dictionary_bc.value.blocks(batch["text"][rows]),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    tokenized = texts.mapInArrow(
        tokenize_batches, f"doc_id long, n_words long, blocks {_BLOCKS_SCHEMA}"
    )
    tokenized = materialize_as_table(
        tokenized.withColumn("row", F.monotonically_increasing_id())
    )
    blocks = tokenized.select("row", "doc_id", F.inline("blocks")).withColumn(
        "block", F.struct("row", "start")
    )

    rank_by_token = numeric_array_literal(
        _rank_tokens_by_frequency(blocks, len(dictionary.pairs)), "int"
    )
    ranks = F.sort_array(
        F.transform(F.array_distinct("tokens"), lambda token: rank_by_token[token])
    )
    template_data = {
        "template": pa.array(range(len(templates)), pa.int32()),
        "label": [template.label for template in templates],
        "is_phrase": [template.is_phrase for template in templates],
        "tokens": dictionary.template_tokens,
    }
    templates_df = materialize_as_table(
        spark.createDataFrame(pa.table(template_data))
        .withColumn("ranks", ranks)
        .coalesce(1)
    )
    candidates = containment_join(
        blocks.withColumn("ranks", ranks), templates_df, threshold
    )

    template_info = templates_df.select(
        "template", "label", F.when(F.col("is_phrase"), F.col("tokens")).alias("phrase")
    )
    matches = lookup(
        candidates.join(blocks, "block"),
        template_info,
        "template",
        "inner",
        spread_by="row",
    )
    with_positions = with_struct_fields(
        matches,
        F.struct(
            F.when(F.col("phrase").isNotNull(), _phrase_positions()).alias("places")
        ),
    )
    verified = with_positions.filter(F.col("places").isNull() | (F.size("places") > 0))
    return LicenseScan(
        tokenized.select("row", "doc_id", "n_words"),
        verified.select(
            "row",
            "doc_id",
            "start",
            "end",
            "template",
            "label",
            "containment",
            "places",
        ),
    )


def _rank_tokens_by_frequency(blocks: DataFrame, n_tokens: int) -> np.ndarray:
    """Return each token's rank by the number of blocks that contain it, rarest first."""
    token_counts = (
        blocks.select(F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .count()
        .toArrow()
    )
    frequencies = np.zeros(n_tokens, np.int64)
    frequencies[token_counts["token"].to_numpy()] = token_counts["count"].to_numpy()
    return np.argsort(np.argsort(frequencies, kind="stable"))


def _phrase_positions() -> Column:
    """Return the word positions where an exact match of `phrase` starts, excluding starts in the block's overlap."""
    length = F.size("phrase")

    def is_phrase_start(position: Column, index: Column) -> Column:
        is_contiguous = F.get("positions", index + length - 1) == position + length - 1
        return (
            (position < F.col("end"))
            & is_contiguous
            & (F.slice("tokens", index + 1, length) == F.col("phrase"))
        )

    return F.filter("positions", is_phrase_start)


@dataclass(frozen=True)
class _Words:
    """The words of a batch of texts as one flat array, with the word offsets of text and paragraph boundaries."""

    spellings: pa.Array
    text_offsets: np.ndarray
    paragraph_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        content, offsets = to_byte_buffer(texts)
        # Insert a space before each text and after the last, so that words from adjacent texts do not merge.
        content = np.insert(content, offsets, ord(" "))
        offsets = offsets + np.arange(len(offsets))
        normalized = _WORD_BYTE_TABLE[content]
        in_word = normalized != 0
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        words = from_byte_buffer(
            normalized[in_word], np.append(0, np.cumsum(ends - starts))
        )
        text_offsets = np.searchsorted(starts, offsets)
        line_offsets = np.searchsorted(starts, np.flatnonzero(content == ord("\n")))
        return cls(
            words,
            text_offsets,
            np.union1d(
                text_offsets, line_offsets[1:][line_offsets[1:] == line_offsets[:-1]]
            ),
        )

    def pairs(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and integer codes of all bigrams of vocabulary words that lie within one text."""
        word_ids = pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()
        can_end_bigram = np.append(word_ids >= 0, False)
        can_end_bigram[self.text_offsets] = False
        positions = np.flatnonzero((word_ids >= 0) & can_end_bigram[1:])
        return (
            positions,
            word_ids[positions].astype(np.int64) * len(vocabulary)
            + word_ids[positions + 1],
        )


@dataclass(frozen=True)
class _Dictionary:
    """The templates' vocabulary and sorted bigram codes. A token is an index into `pairs`, so tokens cannot collide.

    `reach` is the block overlap: each block also includes that many tokens starting after its last word.
    """

    vocabulary: pa.Array
    pairs: np.ndarray
    template_tokens: pa.Array
    reach: int

    @classmethod
    def of(cls, templates: Sequence[Template]) -> "_Dictionary":
        texts = pa.array([template.text for template in templates], pa.large_string())
        if texts.nbytes > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"The templates exceed {MAX_TEMPLATE_BYTES} bytes; scan for them in several parts."
            )
        words = _Words.of(texts)
        lengths = np.diff(words.text_offsets)
        if not templates or lengths.min() < 2:
            raise ValueError("There must be a template, and each needs two words.")
        vocabulary = words.spellings.unique()
        positions, bigram_codes = words.pairs(vocabulary)
        pairs, tokens = np.unique(bigram_codes, return_inverse=True)
        max_phrase_length = lengths[[template.is_phrase for template in templates]].max(
            initial=2
        )
        template_tokens = _to_list_array(
            np.searchsorted(positions, words.text_offsets), tokens.astype(np.int32)
        )
        return cls(vocabulary, pairs, template_tokens, int(max_phrase_length) - 2)

    def blocks(self, texts: pa.Array) -> dict:
        """Return each text's `n_words` and the `blocks` with a template token, with tokens and positions in order."""
        words = _Words.of(texts)
        positions, bigram_codes = words.pairs(self.vocabulary)
        tokens = np.minimum(
            np.searchsorted(self.pairs, bigram_codes), len(self.pairs) - 1
        ).astype(np.int32)
        in_dictionary = self.pairs[tokens] == bigram_codes
        positions = positions[in_dictionary]
        tokens = tokens[in_dictionary]

        starts, ends = words.paragraph_offsets[:-1], words.paragraph_offsets[1:]
        text_ids = np.searchsorted(words.text_offsets, starts, side="right") - 1
        token_starts = np.searchsorted(positions, starts)
        sizes = (
            np.searchsorted(
                positions,
                np.minimum(ends + self.reach, words.text_offsets[text_ids + 1]),
            )
            - token_starts
        )
        starts, ends, text_ids, token_starts, sizes = (
            values[sizes > 0]
            for values in (starts, ends, text_ids, token_starts, sizes)
        )

        offsets = np.append(0, np.cumsum(sizes))
        text_starts = words.text_offsets[text_ids]
        token_indices = np.arange(offsets[-1]) + np.repeat(
            token_starts - offsets[:-1], sizes
        )
        fields = {
            "start": starts - text_starts,
            "end": ends - text_starts,
            "tokens": _to_list_array(offsets, tokens[token_indices]),
            "positions": _to_list_array(
                offsets, positions[token_indices] - np.repeat(text_starts, sizes)
            ),
        }
        blocks = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        blocks_per_text = _to_list_array(
            np.searchsorted(text_ids, np.arange(len(texts) + 1)), blocks
        )
        return {"n_words": np.diff(words.text_offsets), "blocks": blocks_per_text}


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
