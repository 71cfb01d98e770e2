"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A records directory has the following layout. All numbers are little-endian.

``*.records``
    One frame per document: payload length (8 bytes), length checksum (4), payload, and payload
    checksum (4). Checksums are masked CRC-32. The payload contains the document id (8), a flag for
    whether the id is non-null (1), the bytes per token (1) and the token ids.
``*.index``
    The offset of each frame in the matching records file, then that file's size (8 bytes each).
``manifest``
    A Parquet table of the files in order, with their counts. It is written last and lists only the
    output of successful tasks, so orphaned files from failed tasks are never read.

Every row becomes a record, including duplicates. Records are sorted by ascending id, nulls first.
A null or empty text is encoded as just the end-of-sequence (EOS) token.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from smeltery.llm.arrays import lengths_to_offsets, pack
from smeltery.llm.word_cache import CHUNK_BYTES, WordCache
from smeltery.llm.workers import (
    iter_chunk_slices,
    map_batches,
    resolve_filesystem,
    ship_package,
    sanitize_text,
)
from smeltery.operators.ordering import add_running_totals
from smeltery.session import materialize, shuffle_partitions
from smeltery.sources.files import Location

_LENGTH = struct.Struct("<Q")
_PAYLOAD_HEADER = struct.Struct("<q?B")
_CHECKSUM_BYTES = 4
_CHECKSUM_MASK = 0xA282EAD8
_RECORDS_PER_BATCH = 256
_WORDS_PER_CALL = 256


class CorruptRecord(ValueError):
    """Raised when a frame is truncated or fails checksum validation."""


@dataclass(frozen=True)
class TokenizerConfig:
    """A definition for the ``tokenizers`` library and the EOS token id appended to each text.

    ``wordwise`` encodes each distinct word once, which is several times faster. It is suitable for
    tokenizers that discard whitespace and split on whitespace and punctuation; see ``WordCache``.
    """

    definition: str
    end_id: int
    wordwise: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, wordwise: bool = False
    ) -> TokenizerConfig:
        return cls(Path(path).read_text(encoding="utf-8"), end_id, wordwise)


def write_records(
    docs: DataFrame,
    path: str,
    tokenization: TokenizerConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize the documents and write them to a new records directory, one file per id range."""
    spark = docs.sparkSession
    folder = Location(spark, path)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder} already holds records.")
    folder.make_folder()
    ship_package(spark)
    # The last two sort keys let a heavily skewed id span multiple files.
    sort_keys = ["id", "text_hash", "origin"]
    sorted_docs = docs.select(
        col(id_column).cast("long").alias("id"),
        col(text_column).alias("text"),
        xxhash64(text_column).alias("text_hash"),
        spark_partition_id().alias("origin"),
    ).orderBy(*sort_keys)
    files = sorted_docs.select("id", sanitize_text("text").alias("text")).mapInArrow(
        partial(_write_file, str(folder), tokenization),
        "part long, file string, records long, tokens long",
    )
    manifest = add_running_totals(materialize(files), "part", end="tokens")
    manifest = manifest.withColumn("start", expr("end - tokens")).drop("end")
    manifest.write.parquet(str(folder / "manifest"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate all records, returning ``doc_id``, ``ids`` and ``start``.

    Token ids are packed as little-endian unsigned 32-bit integers. ``start`` is the total number of
    tokens in all preceding records.
    """
    folder = str(Location(spark, path))
    schema = "doc_id long, ids binary, start long"
    return map_batches(
        _read_manifest(spark, folder), partial(_scan_files, folder), schema
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read every record once in a seeded random order, returning ``doc_id`` and ``ids``.

    Only the index is sorted. Each record is then fetched by offset.
    """
    folder = str(Location(spark, path))
    schema = "part long, file string, offset long, size long"
    frames = map_batches(
        _read_manifest(spark, folder), partial(_list_frames, folder), schema
    )
    frames = frames.orderBy(xxhash64(lit(seed), "part", "offset"))
    return map_batches(
        frames, partial(_fetch_frames, folder), "doc_id long, ids binary"
    )


def encode_frame(payload: bytes) -> bytes:
    """Frame a payload with a length prefix and checksums of the length and payload."""
    length = _LENGTH.pack(len(payload))
    return b"".join([length, _checksum(length), payload, _checksum(payload)])


def unframe(framed: bytes) -> bytes:
    """Validate exactly one frame and return its payload."""
    payload = framed[_LENGTH.size + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    length = _LENGTH.pack(len(payload))
    if not (
        framed.startswith(length + _checksum(length))
        and framed.endswith(_checksum(payload))
    ):
        raise CorruptRecord("A record does not match its length or its checksums.")
    return payload


def _checksum(data: bytes) -> bytes:
    """Compute a masked CRC-32. Masking keeps it reliable for data with embedded checksums."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _CHECKSUM_MASK) % 2**32).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


class _TokenEncoder:
    """Encodes texts as packed token ids: 2 bytes each if the vocabulary fits, otherwise 4."""

    def __init__(self, tokenization: TokenizerConfig) -> None:
        tokenizer = Tokenizer.from_str(tokenization.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenize = partial(tokenizer.encode, add_special_tokens=False)
        self.width = (
            2
            if max(tokenization.end_id, *tokenizer.get_vocab().values()) < 2**16
            else 4
        )
        self._end = self._pack([tokenization.end_id])
        self._cache = WordCache(self._encode_words) if tokenization.wordwise else None

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        for chunk in iter_chunk_slices(texts, CHUNK_BYTES):
            if self._cache:
                encoded = self._cache.encode(texts[chunk]).to_pylist()
            else:
                encoded = (
                    self._pack(self._tokenize(text.as_py()).ids)
                    for text in texts[chunk]
                )
            yield from (ids + self._end for ids in encoded)

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode each batch of words as one text to halve the cost, then split ids by offset."""
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = [
                word.decode()
                for word in words[batch_start : batch_start + _WORDS_PER_CALL]
            ]
            encoding = self._tokenize(" ".join(batch))
            word_starts = lengths_to_offsets(
                np.array([len(word) + 1 for word in batch])
            )
            offsets = np.searchsorted(
                [start for start, _ in encoding.offsets], word_starts
            )
            ids = self._pack(encoding.ids)
            yield from (
                ids[begin:end]
                for begin, end in pairwise((offsets * self.width).tolist())
            )

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()


_get_encoder = lru_cache(maxsize=1)(_TokenEncoder)


def _write_file(
    folder: str, tokenization: TokenizerConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = _get_encoder(tokenization)
    fs, folder = resolve_filesystem(folder)
    partition_id = TaskContext.get().partitionId()
    name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}"
    num_records = num_tokens = offset = 0
    with (
        fs.open_output_stream(
            f"{folder}/{name}.records", buffer_size=2**20
        ) as data_file,
        fs.open_output_stream(
            f"{folder}/{name}.index", buffer_size=2**16
        ) as index_file,
    ):
        for batch in chain([first_batch], batches):
            for doc_id, ids in zip(
                batch["id"].to_pylist(), encoder.encode(batch["text"])
            ):
                header = _PAYLOAD_HEADER.pack(
                    doc_id or 0, doc_id is not None, encoder.width
                )
                index_file.write(_LENGTH.pack(offset))
                offset += data_file.write(encode_frame(header + ids))
                num_records += 1
                num_tokens += len(ids) // encoder.width
        index_file.write(_LENGTH.pack(offset))
    yield pa.record_batch(
        {
            "part": [partition_id],
            "file": [name],
            "records": [num_records],
            "tokens": [num_tokens],
        }
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.parquet(f"{folder}/manifest")
    return files.repartitionById(shuffle_partitions(spark), col("part").cast("int"))


def _read_offsets(folder: str, file_info: dict) -> np.ndarray:
    fs, path = resolve_filesystem(f"{folder}/{file_info['file']}.index")
    with fs.open_input_stream(path) as index_file:
        offsets = np.frombuffer(index_file.read(), "<i8")
    if len(offsets) != file_info["records"] + 1:
        raise CorruptRecord(
            f"The index of {file_info['file']} does not list all its records."
        )
    return offsets


def _scan_files(folder: str, files: pa.RecordBatch) -> Iterator[dict]:
    fs, root = resolve_filesystem(folder)
    for file_info in files.to_pylist():
        offsets = _read_offsets(folder, file_info)
        token_start = file_info["start"]
        with fs.open_input_stream(f"{root}/{file_info['file']}.records") as data_file:
            for start in range(0, file_info["records"], _RECORDS_PER_BATCH):
                bounds = (
                    offsets[start : start + _RECORDS_PER_BATCH + 1] - offsets[start]
                ).tolist()
                block = data_file.read(bounds[-1])
                columns, token_offsets = _parse_frames(
                    block[begin:end] for begin, end in pairwise(bounds)
                )
                yield columns | {"start": token_start + token_offsets[:-1]}
                token_start += int(token_offsets[-1])


def _list_frames(folder: str, files: pa.RecordBatch) -> Iterator[dict]:
    for file_info in files.to_pylist():
        offsets = _read_offsets(folder, file_info)
        columns = {
            name: pa.repeat(file_info[name], file_info["records"])
            for name in ("part", "file")
        }
        yield columns | {"offset": offsets[:-1], "size": np.diff(offsets)}


def _fetch_frames(folder: str, wanted: pa.RecordBatch) -> Iterator[dict]:
    fs, root = resolve_filesystem(folder)
    for start in range(0, wanted.num_rows, _RECORDS_PER_BATCH):
        entries = wanted.slice(start, _RECORDS_PER_BATCH).to_pylist()
        sorted_entries = sorted(
            entries, key=lambda entry: (entry["file"], entry["offset"])
        )
        for name, group in groupby(sorted_entries, lambda entry: entry["file"]):
            with fs.open_input_file(f"{root}/{name}.records") as data_file:
                for entry in group:
                    entry["frame"] = data_file.read_at(entry["size"], entry["offset"])
        yield _parse_frames(entry["frame"] for entry in entries)[0]


def _parse_frames(frames: Iterable[bytes]) -> tuple[dict, np.ndarray]:
    """Parse frames into ``doc_id`` and ``ids`` columns, and return them with the token offsets."""
    doc_ids, token_arrays = [], []
    for payload in map(unframe, frames):
        doc_id, has_id, width = _PAYLOAD_HEADER.unpack_from(payload)
        doc_ids.append(doc_id if has_id else None)
        token_arrays.append(
            np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD_HEADER.size)
        )
    token_offsets = lengths_to_offsets(np.array([len(ids) for ids in token_arrays]))
    packed = pack(np.concatenate(token_arrays, dtype="<u4"), token_offsets)
    return {"doc_id": pa.array(doc_ids, pa.int64()), "ids": packed}, token_offsets
