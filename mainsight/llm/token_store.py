"""On-disk token ID storage: one zstandard frame per document, all compressed with a shared dictionary.

A store is a write-once directory:

    dictionary-<sha256>.bin    compression dictionary, trained on the serialized token IDs of short documents
    frames/<part>-<attempt>    concatenated frames, in ascending doc_id order within and across files
    index/                     Parquet: each document's file, offset, frame length and token count
    manifest.json              written last: the dictionary hash, the token ID dtype and the ordered file list

Any document can be read with a single seek. Each task attempt writes its own frame file, and the index, which Spark
commits, references only files from successful attempts, so a lost executor leaves at most an orphaned file.
Executors access frame files through `pyarrow.fs`, which supports local and mounted directories, HDFS, S3 and GCS.
"""

import hashlib
import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mainsight.llm.distribution import bounded_sample
from mainsight.llm.expressions import text_or_empty
from mainsight.llm.tasks import (
    from_byte_buffer,
    iter_key_slices,
    ship_library,
    iter_text_chunks,
)
from mainsight.llm.tokenizing import CHUNK_BYTES, CHUNK_ROWS, ID_TYPE, TextEncoder
from mainsight.storage.folders import Folder

_INDEX_SCHEMA = "doc_id long, file string, offset long, n_bytes long, start_in_file long, n_tokens long"
_MANIFEST_FILE = "manifest.json"
_SHORT_TEXT_BYTES = 4096
_READ_BYTES = 1 << 20


@dataclass(frozen=True)
class Manifest:
    """Metadata that readers need alongside the index. `file_starts` maps each frame file to its global token offset."""

    dictionary_sha256: str
    tokenizer_sha256: str
    id_type: str
    end_id: int
    n_tokens: int
    file_starts: dict[str, int]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    sample_size: int = 1024,
    dictionary_bytes: int = 32 << 10,
    level: int = 3,
    seed: int = 0,
) -> Manifest:
    """Tokenize each text, append `end_id`, and write a new store. Raises `FileExistsError` if one already exists.

    The dictionary is trained on at most `sample_size` short documents, since those benefit from it; it only affects
    file size. A null or empty text is stored as just `end_id`. Rows are not deduplicated. Null `doc_id` values sort
    first, and rows with the same `doc_id` are ordered by text. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.find(_MANIFEST_FILE):
        raise FileExistsError(f"{folder} holds a token store already.")
    ship_library(spark)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    encoder = TextEncoder(tokenizer_path, end_id)
    id_type = "<u2" if encoder.greatest_id() < 2**16 else "<u4"

    short_texts = texts.filter(F.octet_length("text") <= _SHORT_TEXT_BYTES)
    sample = bounded_sample(
        short_texts, sample_size, "doc_id", seed, population=texts.count()
    ).toArrow()
    dictionary = train_dictionary(
        _serialize_token_ids(sample["text"].combine_chunks(), encoder, id_type),
        dictionary_bytes,
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    if not target.find(_dictionary_filename(digest)):
        target.create_file(_dictionary_filename(digest), dictionary)

    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    uri = target.uri
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_texts.mapInArrow(
        lambda batches: _write_frames(
            batches, uri, broadcast_encoder.value, id_type, dictionary, level
        ),
        _INDEX_SCHEMA,
    ).write.parquet(f"{uri}/index")

    tokens_per_file = dict(
        sorted(_read_index(spark, uri).groupBy("file").agg(F.sum("n_tokens")).collect())
    )
    *starts, total_tokens = accumulate(tokens_per_file.values(), initial=0)
    tokenizer_digest = hashlib.sha256(encoder.definition.encode()).hexdigest()
    manifest = Manifest(
        digest,
        tokenizer_digest,
        id_type,
        end_id,
        total_tokens,
        dict(zip(tokens_per_file, starts, strict=True)),
    )
    target.create_file(_MANIFEST_FILE, json.dumps(asdict(manifest), indent=1))
    return manifest


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read a store as `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian 32-bit integers).

    `where` is a predicate on `doc_id`. It is pushed down to the index, so only the matching frames are read.
    Raises `ValueError` if the dictionary does not match the one used to write the frames.
    """
    ship_library(spark)
    source = Folder(spark, folder)
    uri = source.uri
    manifest = Manifest(**json.loads(source.read_text(_MANIFEST_FILE)))
    fs, path = _resolve_path(uri, _dictionary_filename(manifest.dictionary_sha256))
    with fs.open_input_file(path) as stream:
        dictionary = stream.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
        raise ValueError(f"The dictionary of {folder} does not match its hash.")
    index = (
        _read_index(spark, uri)
        if where is None
        else _read_index(spark, uri).filter(where)
    )
    return index.mapInArrow(
        lambda batches: _read_frames(batches, uri, manifest, dictionary),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to a raw-content dictionary if there are too few samples."""
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"".join([bytes(8), *samples])[:size]


def _dictionary_filename(digest: str) -> str:
    return f"dictionary-{digest}.bin"


def _read_index(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{uri}/index")


def _resolve_path(uri: str, relative_path: str) -> tuple[FileSystem, str]:
    fs, root = FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
    return fs, posixpath.join(root, relative_path)


def _serialize_token_ids(
    texts: pa.Array, encoder: TextEncoder, id_type: str
) -> list[bytes]:
    ids, offsets = encoder.encode(texts)
    ids = ids.astype(id_type)
    return [ids[start:end].tobytes() for start, end in pairwise(offsets.tolist())]


def _write_frames(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: TextEncoder,
    id_type: str,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write one range partition of documents to a single frame file and yield its index rows."""
    chunks = (
        batch[rows]
        for batch in batches
        for rows in iter_text_chunks(batch["text"], CHUNK_BYTES, CHUNK_ROWS)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    filename = f"frames/{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
    fs, path = _resolve_path(uri, filename)
    fs.create_dir(posixpath.dirname(path))
    tokens_written = 0
    with fs.open_output_stream(path, compression=None) as stream:
        for chunk in chain([first_chunk], chunks):
            serialized = _serialize_token_ids(chunk["text"], encoder, id_type)
            frames = [compressor.compress(ids) for ids in serialized]
            n_bytes = np.array([len(frame) for frame in frames])
            n_tokens = (
                np.array([len(ids) for ids in serialized]) // np.dtype(id_type).itemsize
            )
            index_rows = {
                "doc_id": chunk["doc_id"],
                "file": pa.repeat(filename, len(frames)),
                "offset": stream.tell() + np.cumsum(n_bytes) - n_bytes,
                "n_bytes": n_bytes,
                "start_in_file": tokens_written + np.cumsum(n_tokens) - n_tokens,
                "n_tokens": n_tokens,
            }
            stream.write(b"".join(frames))
            tokens_written += n_tokens.sum()
            yield pa.record_batch(index_rows)


def _read_frames(
    batches: Iterator[pa.RecordBatch], uri: str, manifest: Manifest, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for filename, index_rows, frames in _fetch_frames(batches, uri):
        serialized = [decompressor.decompress(frame) for frame in frames]
        ids = np.frombuffer(b"".join(serialized), manifest.id_type)
        offsets = np.cumsum([0, *map(len, serialized)]) // ids.itemsize
        documents = {
            "doc_id": index_rows["doc_id"],
            "start": manifest.file_starts[filename]
            + index_rows["start_in_file"].to_numpy(),
            "n_tokens": np.diff(offsets),
            "ids": from_byte_buffer(
                ids.astype(ID_TYPE), offsets * ID_TYPE.itemsize
            ).cast(pa.binary()),
        }
        yield pa.record_batch(documents)


def _fetch_frames(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[tuple[str, pa.RecordBatch, list[bytes]]]:
    """Yield `(filename, index rows, frames)` tuples, coalescing nearby frames into a single range read."""
    for batch in batches:
        filenames = batch["file"].to_numpy(zero_copy_only=False)
        for file_slice in iter_key_slices(filenames):
            filename = filenames[file_slice.start]
            index_rows = batch[file_slice]
            starts = index_rows["offset"].to_numpy()
            ends = starts + index_rows["n_bytes"].to_numpy()
            fs, path = _resolve_path(uri, filename)
            with fs.open_input_file(path) as stream:
                for read_slice in iter_key_slices(starts // _READ_BYTES):
                    read_offset = starts[read_slice].min()
                    content = stream.read_at(
                        ends[read_slice].max() - read_offset, read_offset
                    )
                    bounds = zip(
                        starts[read_slice] - read_offset,
                        ends[read_slice] - read_offset,
                        strict=True,
                    )
                    yield filename, index_rows[read_slice], [
                        content[start:end] for start, end in bounds
                    ]
