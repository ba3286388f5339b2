"""Encode text to token IDs with a `tokenizers` file, caching the IDs of distinct words on each worker."""

import json
import os
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from mainsight.llm.tasks import from_byte_buffer, to_byte_buffer

ID_TYPE = np.dtype("<u4")
CHUNK_BYTES, CHUNK_ROWS = 4 << 20, 8192

# Tokenizer pipeline steps that never operate across the boundaries found by `_word_boundary_mask`.
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BARE_WORD_PRE_TOKENIZERS = [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}]
_WORD_LOCAL_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    _BARE_WORD_PRE_TOKENIZERS,
)
_WORDS_PER_CALL = 1024
# ASCII punctuation, excluding characters commonly used in special tokens.
_BOUNDARY_PUNCTUATION = '!"#$%&()*+,-.:;=?@\\^`{}~'
# Latin-1 letters are unchanged by NFC, lowercased identically by Python and the tokenizer, and not split by `_WORD_SPLIT`.
_PLAIN_WORD = re.compile("[ \n]*([A-Za-zÀ-ÖØ-öø-ÿ]+)")
_BYTE_LEVEL_LETTERS = {
    ord(letter): ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(
        letter.lower()
    )[0][0]
    for letter in filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. `folder` defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes text to the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`, followed by `end_id`.

    Broadcast the encoder so that the file is read only on the driver and each worker caches up to `max_words` words
    across tasks. Falls back to encoding whole texts unless the tokenizer is known to handle words independently.
    """

    def __init__(self, path: str, end_id: int, max_words: int = 600_000):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.by_word = _tokenizes_words_independently(json.loads(self.definition))
        self._folds_words = self.by_word and _ignores_case_and_whitespace(
            json.loads(self.definition)
        )
        self._max_words = max_words
        self._known: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        } | {"_known": {}}

    def greatest_id(self) -> int:
        return max(self.end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and their offsets: the start of each text, then the end of the last."""
        content, text_offsets = to_byte_buffer(texts)
        is_start = (
            _word_boundary_mask(content)
            if self.by_word
            else np.zeros(len(content) + 1, bool)
        )
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        words = from_byte_buffer(content, starts).dictionary_encode()
        distinct_words = (
            words.dictionary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids, word_offsets = to_byte_buffer(
            pa.array(self._ids_of(distinct_words), pa.large_binary()).take(
                words.indices
            )
        )
        offsets = (
            word_offsets[np.searchsorted(starts, text_offsets)] // ID_TYPE.itemsize
        )
        return np.insert(
            ids.view(ID_TYPE), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        # Fast path: the tokenizer's regexes cost more than its model, and plain words can skip them.
        tokenize = self._tokenizer.model.tokenize
        slow_path_indices = []
        for i in cache_misses:
            if self._folds_words and (match := _PLAIN_WORD.fullmatch(words[i])):
                encoded[i] = array(
                    "I",
                    [
                        token.id
                        for token in tokenize(match[1].translate(_BYTE_LEVEL_LETTERS))
                    ],
                ).tobytes()
            else:
                slow_path_indices.append(i)
        for start in range(0, len(slow_path_indices), _WORDS_PER_CALL):
            batch_indices = slow_path_indices[start : start + _WORDS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                [words[i] for i in batch_indices], add_special_tokens=False
            )
            for i, encoding in zip(batch_indices, encodings, strict=True):
                encoded[i] = array("I", encoding.ids).tobytes()
        self._known.update(
            (words[i], encoded[i]) for i in cache_misses if len(words[i]) <= 32
        )
        # Evict the newest cache entries first, since frequent words tend to be seen early.
        while len(self._known) > self._max_words:
            self._known.popitem()
        return encoded


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _ignores_case_and_whitespace(definition: dict) -> bool:
    return (
        {"type": "Lowercase"}
        in _get_stage_steps(definition["normalizer"], "normalizers")
        and _get_stage_steps(definition["pre_tokenizer"], "pretokenizers")
        == _BARE_WORD_PRE_TOKENIZERS
        and not any(
            token["normalized"] or token["content"].isalpha()
            for token in definition["added_tokens"]
        )
    )


def _tokenizes_words_independently(definition: dict) -> bool:
    return (
        all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in _get_stage_steps(definition["normalizer"], "normalizers")
        )
        and _get_stage_steps(definition["pre_tokenizer"], "pretokenizers")
        in _WORD_LOCAL_PRE_TOKENIZERS
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n" + _BOUNDARY_PUNCTUATION)
            for token in definition["added_tokens"]
        )
    )


def _word_boundary_mask(content: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 byte offsets that no token can span.

    A boundary falls between an ASCII letter and a `_BOUNDARY_PUNCTUATION` character, or before a space or line feed
    that follows a known non-whitespace character: visible ASCII, U+00C0 to U+07FF, or U+4000 to U+D7FF.
    """

    def between(values: np.ndarray, low: int, high: int) -> np.ndarray:
        return (values >= low) & (values <= high)

    padded = np.pad(content, (3, 1))
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    after_non_whitespace = (
        between(prev1, 0x21, 0x7E)
        | between(prev2, 0xC3, 0xDF)
        | between(prev3, 0xE4, 0xED)
    )
    after_letter = between(prev1 | 0x20, ord("a"), ord("z"))
    is_whitespace = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = np.frombuffer(
        current.tobytes().translate(
            bytes(chr(byte) in _BOUNDARY_PUNCTUATION for byte in range(256))
        ),
        bool,
    )
    return after_non_whitespace & is_whitespace | after_letter & is_punctuation
