"""Helpers for the operators that run NumPy and Arrow code inside Spark tasks."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from mainsight.session import new_scratch_path
from mainsight.storage.folders import Folder


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this package into the shared scratch folder and register it so that executors can import it."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The package was submitted as an archive, which Spark has already distributed.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    parent_dir, _, file_name = (
        f"{new_scratch_path(spark, package_dir.name)}.zip".rpartition("/")
    )
    folder = Folder(spark, parent_dir)
    folder.create_file(file_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{file_name}")


def release_memory() -> None:
    """Release unused allocator memory to the OS. A reused worker otherwise retains the peak usage of earlier tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def iter_key_slices(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(keys)])
        if end > start
    )


def iter_text_chunks(texts: pa.Array, max_bytes: int, max_rows: int) -> Iterator[slice]:
    """Yield row slices that bound a task's memory usage. Only a chunk's last text may push it over `max_bytes`."""
    weights = np.maximum(
        pc.binary_length(texts).to_numpy().astype(np.int64), max_bytes // max_rows
    )
    return iter_key_slices((np.cumsum(weights) - weights) // max_bytes)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the start offsets plus the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the data. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. Word `i` is `vocabulary[codes[i]]` and belongs to text `owners[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.not_equal(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word after ASCII lowercasing."""
        lower_vocab = (
            pc.ascii_lower(self.vocabulary)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lower_vocab), np.uint64, len(lower_vocab)
        )[self.codes]
