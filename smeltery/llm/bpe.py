"""Byte-level BPE encoding and decoding using the merge ranks from a ``.tiktoken`` file.

Pending merges are held in a bucket queue keyed by rank. A three-level bitmap tracks non-empty
buckets, so finding the lowest rank takes three find-first-set steps regardless of pre-token length.

Token ids are packed into one binary value per text as little-endian unsigned 32-bit integers; read
them with ``numpy.frombuffer(ids, "<u4")``. Rows are processed independently, without a shuffle.
Null or empty text produces no ids, and special-token strings are encoded as ordinary text.
"""

from __future__ import annotations

import struct
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from smeltery.llm.arrays import pack, to_bytes_and_offsets
from smeltery.llm.word_cache import CHUNK_BYTES, WordCache
from smeltery.llm.workers import map_texts, ship_package

# The pattern that the rank files were trained with. Each match is one pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    """BPE column functions for one vocabulary.

    The rank file's contents are shipped to executors, so they do not need access to the file.
    """

    def __init__(self, ranks_path: str) -> None:
        self._ranks = Path(ranks_path).read_bytes()

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed token ids."""
        return map_texts(self._encode, text, "binary", CHUNK_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes. Null decodes to empty bytes; unknown ids raise."""
        ship_package(SparkSession.active())
        return arrow_udf(self._decode, "binary")(coalesce(ids, lit(b"")))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""
        return map_texts(
            self._round_trip, text, "struct<ids: binary, decoded: binary>", CHUNK_BYTES
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        return _load_vocabulary(self._ranks).encode(texts)

    def _decode(self, ids: pa.Array) -> pa.Array:
        return _load_vocabulary(self._ranks).decode(ids)

    def _round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        return pa.StructArray.from_arrays([ids, self._decode(ids)], ["ids", "decoded"])


class Vocabulary:
    """A vocabulary parsed from a rank file. Each line has a base64 token and its rank (its id)."""

    def __init__(self, rank_file: bytes) -> None:
        lines = map(bytes.split, rank_file.splitlines())
        self._ranks = {
            b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        tokens = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )
        self._queue = RankQueue(len(self._tokens))
        # This regex engine matches the same Unicode letters and digits as tiktoken's; other
        # engines match more.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._cache = WordCache(lambda words: map(self._encode_word, words))

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._cache.encode(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(ids)
        tokens = self._tokens.take(data.view("<u4"))
        if tokens.null_count or np.any(offsets % 4):
            raise ValueError("These are not token ids of this vocabulary.")
        decoded, token_offsets = to_bytes_and_offsets(tokens)
        return pack(decoded, token_offsets[offsets // 4])

    def _encode_word(self, word: bytes) -> bytes:
        ids = []
        for piece, _ in self._split(word.decode()):
            ids += self._merge(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

        Parts form a doubly linked list indexed by start position. ``pair_ranks`` holds the rank of
        each part merged with its successor, so a queue entry with any other rank is stale.
        """
        get_rank, push = self._ranks.get, self._queue.push
        if (token_id := get_rank(piece)) is not None:
            return [token_id]
        size = len(piece)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        pair_ranks = [
            get_rank(piece[start : start + 2]) for start in range(size - 1)
        ] + [None]
        for start, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, start)

        for start in self._queue.drain(pair_ranks):
            right = next_pos[start]
            end = next_pos[start] = next_pos[right]
            prev_pos[end] = start
            pair_ranks[right] = None
            rank = pair_ranks[start] = (
                get_rank(piece[start : next_pos[end]]) if end < size else None
            )
            if rank is not None:
                push(rank, start)
            if start:
                left = prev_pos[start]
                rank = pair_ranks[left] = get_rank(piece[left:end])
                if rank is not None:
                    push(rank, left)

        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[piece[start : next_pos[start]]])
            start = next_pos[start]
        return ids


class RankQueue:
    """A bucket priority queue of positions, keyed by rank.

    A set bit marks a non-empty bucket within 1, 64 or 4,096 ranks, depending on the bitmap level.
    """

    def __init__(self, num_ranks: int) -> None:
        self._buckets: dict[int, list[int]] = {}
        self._leaves = [0] * (num_ranks // 64 + 1)
        self._branches = [0] * (num_ranks // 4096 + 1)
        self._root = 0
        self._unsorted: set[int] = set()

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            self._buckets[rank].append(position)
            self._unsorted.add(rank)
            return
        self._buckets[rank] = [position]
        leaf = rank >> 6
        if not self._leaves[leaf]:
            self._branches[leaf >> 6] |= 1 << (leaf & 63)
            self._root |= 1 << (leaf >> 6)
        self._leaves[leaf] |= 1 << (rank & 63)

    def drain(self, current_ranks: list[int | None]) -> Iterator[int]:
        """Yield positions in (rank, position) order, including those pushed during iteration.

        Stale entries, whose rank no longer matches ``current_ranks[position]``, are skipped.
        """
        buckets = self._buckets
        leaves = self._leaves
        branches = self._branches
        while bits := self._root:
            branch = (bits & -bits).bit_length() - 1
            bits = branches[branch]
            leaf = branch * 64 + (bits & -bits).bit_length() - 1
            bits = leaves[leaf]
            rank = leaf * 64 + (bits & -bits).bit_length() - 1

            bucket = buckets[rank]
            if rank in self._unsorted:
                self._unsorted.remove(rank)
                bucket.sort(reverse=True)
            position = bucket.pop()
            if not bucket:
                del buckets[rank]
                leaves[leaf] = bits = bits & (bits - 1)
                if not bits:
                    branches[branch] &= branches[branch] - 1
                    if not branches[branch]:
                        self._root &= self._root - 1
            if current_ranks[position] == rank:
                yield position


_load_vocabulary = lru_cache(maxsize=1)(Vocabulary)
