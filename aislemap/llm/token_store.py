"""Compressed binary storage for token ids, with random access to individual documents.

Short documents compress poorly on their own, so all share a Zstandard dictionary. Store layout:

``dictionary.zdict``
    The dictionary, trained on the serialised token ids of a sample of documents.
``tokens/*.zst``
    A skippable frame with the dictionary's SHA-256, followed by one frame per document. Token ids
    are little-endian and 2 bytes wide, or 4 for larger vocabularies. File names and frames follow
    document order.
``index/``
    Parquet index with each document's ``doc_id``, token range (``start``, ``n_tokens``) and frame
    location (``file``, ``offset``, ``size``). Unreferenced files are orphans from failed tasks.
``manifest.json``
    The dictionary's SHA-256 and the token id dtype. Written last to commit the store.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, octet_length, pmod, xxhash64

from aislemap.llm.arrays import (
    byte_strings,
    lengths_to_offsets,
    pack_uint32,
    slice_by_weight,
    run_start_mask,
)
from aislemap.llm.columns import select_id_and_text
from aislemap.llm.runtime import (
    map_texts,
    materialise_and_free_shuffles,
    ship_library,
    split_text_batches,
)
from aislemap.llm.tokenizing import BYTES_PER_BATCH, DocumentEncoder
from aislemap.session import task_count
from aislemap.sources.files import Location

SKIPPABLE_FRAME_MAGIC = 0x184D2A50
COMPRESSION_LEVEL = 3
# Longer documents benefit little from a dictionary, so they are excluded from training.
MAX_SAMPLE_BYTES = 16_384
TOKENS_PER_BATCH = 1 << 21
INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, size bigint"


@dataclass(frozen=True)
class _StoreLayout:
    """The metadata a task needs to read or write token files under the ``folder`` URI."""

    folder: str
    dictionary: bytes
    id_type: str

    @property
    def header(self) -> bytes:
        digest = hashlib.sha256(self.dictionary).digest()
        return struct.pack("<II", SKIPPABLE_FRAME_MAGIC, len(digest)) + digest

    def connect(self) -> tuple[FileSystem, str]:
        """Return the file system and folder path, mapping Hadoop's ``s3a`` to pyarrow's ``s3``."""
        return FileSystem.from_uri(re.sub("^s3a:", "s3:", self.folder))


class TokenStore:
    """A token store whose path must be accessible to Spark and to pyarrow on every executor."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, str(path))

    def write(
        self,
        docs: DataFrame,
        encoder: DocumentEncoder,
        dictionary_bytes: int = 112_640,
        sample_documents: int = 4000,
        file_bytes: int = 1 << 28,
    ) -> None:
        """Tokenize and write whole documents in ascending ``doc_id`` order.

        The target directory must be empty or absent. The dictionary is trained on at most
        ``sample_documents`` documents; if there are too few to train on, the raw samples are used
        as the dictionary. Output rolls over to a new file once it reaches ``file_bytes``.

        Each row is a separate document. Null ids sort first, and ties are broken by text hash. Null
        or empty text encodes to just the end-of-document token. Empty input writes an empty store.
        """
        if self._root.children():
            raise FileExistsError(self._root.path)
        texts = select_id_and_text(docs)
        id_type = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
        samples = _serialised_sample(texts, encoder, id_type, sample_documents)
        layout = _StoreLayout(
            (self._root / "tokens").uri(),
            _train_zstd_dictionary(samples, dictionary_bytes),
            id_type,
        )
        (self._root / "dictionary.zdict").create_bytes(layout.dictionary)

        # Use the input partition id as the last sort key so identical rows can span partitions.
        sort_keys = ["doc_id", "text_hash", "split"]
        frames = materialise_and_free_shuffles(
            texts.selectExpr(
                "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS split"
            )
            .repartitionByRange(task_count(self._spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                lambda batches: _write_files(batches, encoder, layout, file_bytes),
                INDEX_SCHEMA,
            )
        )
        file_offsets = (
            frames.groupBy("file")
            .agg(F.sum("n_tokens").alias("total"))
            .selectExpr("file", "sum(total) OVER (ORDER BY file) - total AS earlier")
        )
        index = frames.join(file_offsets, "file").withColumn(
            "start", expr("start + earlier")
        )
        index = index.select(*frames.columns).sortWithinPartitions("start")
        index.write.parquet((self._root / "index").path)
        manifest = {
            "dictionary_sha256": hashlib.sha256(layout.dictionary).hexdigest(),
            "id_type": id_type,
            "end_id": encoder.end_id,
        }
        (self._root / "manifest.json").create_text(json.dumps(manifest, indent=2))

    def index(self) -> DataFrame:
        """Return the index of each document's token range and frame location."""
        return self._spark.read.schema(INDEX_SCHEMA).parquet(
            (self._root / "index").path
        )

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Read ``doc_id, start, n_tokens, ids`` for the index rows that match ``condition``.

        Only matching frames are fetched. ``ids`` holds little-endian 32-bit integers. A dictionary
        mismatch or a corrupt frame raises an error.
        """
        manifest = json.loads((self._root / "manifest.json").read_text())
        dictionary = (self._root / "dictionary.zdict").read_bytes()
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(f"{self._root.path} was written with another dictionary")
        layout = _StoreLayout(
            (self._root / "tokens").uri(), dictionary, manifest["id_type"]
        )
        ship_library(self._spark)
        return (
            self.index()
            .filter(condition)
            .repartitionByRange(task_count(self._spark), "start")
            .sortWithinPartitions("start")
            .mapInArrow(
                lambda batches: _read_frames(batches, layout),
                "doc_id bigint, start bigint, n_tokens bigint, ids binary",
            )
        )


def _serialise(
    encoder: DocumentEncoder, id_type: str, texts: pa.Array
) -> list[np.ndarray]:
    ids, offsets = encoder(texts)
    return np.split(ids.astype(id_type), offsets[1:-1])


def _serialised_sample(
    texts: DataFrame, encoder: DocumentEncoder, id_type: str, n_documents: int
) -> list[bytes]:
    def serialise_batch(batch: pa.RecordBatch) -> dict:
        return {
            "ids": [
                ids.tobytes() for ids in _serialise(encoder, id_type, batch["text"])
            ]
        }

    n_buckets = max(1, -(-texts.count() // n_documents))
    is_sampled = pmod(xxhash64("doc_id", "text"), lit(n_buckets)) == 0
    sample = texts.filter(
        is_sampled & (octet_length("text") <= MAX_SAMPLE_BYTES)
    ).select("text")
    serialised = map_texts(
        sample.distinct(), serialise_batch, "ids binary", BYTES_PER_BATCH
    )
    return byte_strings(
        serialised.orderBy(xxhash64("ids")).limit(n_documents).toArrow()["ids"]
    )


def _train_zstd_dictionary(samples: list[bytes], n_bytes: int) -> bytes:
    try:
        return zstandard.train_dictionary(n_bytes, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-n_bytes:]


def _write_files(
    batches: Iterable[pa.RecordBatch],
    encoder: DocumentEncoder,
    layout: _StoreLayout,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's token files and yield index rows with ``start`` relative to each file."""
    dictionary = zstandard.ZstdCompressionDict(layout.dictionary)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_checksum=True
    )
    file_system, folder = layout.connect()
    pending_batches = split_text_batches(batches, BYTES_PER_BATCH)
    for file_number, first_batch in enumerate(pending_batches):
        # File names are unique per task attempt; Spark commits only one attempt's index rows.
        file_name = f"{TaskContext.get().partitionId():08d}-{file_number:06d}-{uuid.uuid4().hex}.zst"
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            f"{folder}/{file_name}", compression=None
        ) as file:
            byte_offset, token_offset = file.write(layout.header), 0
            for batch in chain([first_batch], pending_batches):
                documents = _serialise(encoder, layout.id_type, batch["text"])
                frames = list(map(compressor.compress, documents))
                file.write(b"".join(frames))
                token_offsets = token_offset + lengths_to_offsets(
                    list(map(len, documents))
                )
                byte_offsets = byte_offset + lengths_to_offsets(list(map(len, frames)))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "start": token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "file": pa.repeat(file_name, len(batch)),
                        "offset": byte_offsets[:-1],
                        "size": np.diff(byte_offsets),
                    }
                )
                byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
                if byte_offset >= file_bytes:
                    break


def _read_frames(
    batches: Iterable[pa.RecordBatch], layout: _StoreLayout
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(layout.dictionary)
    )
    file_system, folder = layout.connect()
    for batch in batches:
        file_names = batch["file"].to_numpy(zero_copy_only=False)
        for entries in _split_into_runs(batch, run_start_mask(file_names)):
            with file_system.open_input_file(f"{folder}/{entries['file'][0]}") as file:
                if file.read(len(layout.header)) != layout.header:
                    raise ValueError(
                        f"{entries['file'][0]} was written with another dictionary"
                    )
                for row_slice in slice_by_weight(
                    entries["n_tokens"].to_numpy(), TOKENS_PER_BATCH
                ):
                    entry_batch = entries[row_slice]
                    payloads = map(
                        decompressor.decompress, _fetch_frame_bytes(file, entry_batch)
                    )
                    documents = [
                        np.frombuffer(payload, layout.id_type) for payload in payloads
                    ]
                    offsets = lengths_to_offsets(list(map(len, documents)))
                    yield pa.record_batch(
                        {
                            "doc_id": entry_batch["doc_id"],
                            "start": entry_batch["start"],
                            "n_tokens": np.diff(offsets),
                            "ids": pack_uint32(np.concatenate(documents), offsets),
                        }
                    )


def _fetch_frame_bytes(file: pa.NativeFile, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the frame for each index entry, coalescing contiguous frames into a single read."""
    starts = entries["offset"].to_numpy()
    sizes = entries["size"].to_numpy()
    for run in _split_into_runs(
        entries, run_start_mask(starts - lengths_to_offsets(sizes)[:-1])
    ):
        bounds = lengths_to_offsets(run["size"].to_numpy()).tolist()
        buffer = file.read_at(bounds[-1], run["offset"][0].as_py())
        yield from (buffer[start:end] for start, end in zip(bounds, bounds[1:]))


def _split_into_runs(
    batch: pa.RecordBatch, is_run_start: np.ndarray
) -> Iterator[pa.RecordBatch]:
    bounds = [*np.flatnonzero(is_run_start).tolist(), len(batch)]
    return (batch[start:end] for start, end in zip(bounds, bounds[1:]))
