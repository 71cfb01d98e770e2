"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from base64 import b64decode, b64encode
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from smeltery.llm.bpe import SPLIT_PATTERN, BytePairCodec, RankQueue, Vocabulary
from smeltery.llm.queries import MULTILINGUAL_RANKS
from smeltery.llm.word_cache import WordCache, resolve_tokenizer_path
from tests.helpers import explain_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXTS_STRATEGY,
    create_documents_df,
    add_conflicting_columns,
)


def build_tiktoken_encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def both():
    rank_file = Path(resolve_tokenizer_path(MULTILINGUAL_RANKS)).read_bytes()
    return Vocabulary(rank_file), build_tiktoken_encoding(rank_file)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(resolve_tokenizer_path(MULTILINGUAL_RANKS))


@given(EDGE_CASE_TEXTS_STRATEGY)
@settings(max_examples=300, deadline=None, database=None)
def test_token_ids_match_tiktoken(both, texts):
    vocabulary, reference = both
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert list(map(unpacked, encoded)) == list(map(reference.encode_ordinary, texts))


def test_splitting_matches_tiktoken_across_unicode_versions(both):
    vocabulary, reference = both
    # The apostrophe groups with the "s" after a letter or digit, else with the preceding symbol.
    texts = [
        f"1{chr(codepoint)}'s"
        for codepoint in [*range(0, 0xD800, 7), *range(0xE000, 0x40000, 7)]
    ]
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert list(map(unpacked, encoded)) == list(map(reference.encode_ordinary, texts))


@pytest.mark.parametrize("seed", range(5))
def test_merge_can_enable_lower_rank_merge(seed):
    rng = Random(seed)
    merged = {bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)}
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(sorted(merged), len(merged)),
    ]
    rank_file = b"\n".join(
        b"%s %d" % (b64encode(token), 37 * n) for n, token in enumerate(tokens)
    )
    texts = ["".join(rng.choices("ab", k=length)) for length in range(1, 300)]

    encoded = Vocabulary(rank_file).encode(pa.array(texts)).to_pylist()
    assert list(map(unpacked, encoded)) == list(
        map(build_tiktoken_encoding(rank_file).encode_ordinary, texts)
    )


def test_queue_orders_by_rank_then_position_and_skips_stale_entries():
    queue = RankQueue(70_000)
    current_ranks = [69_999, 64, None, 64, 4096, 0]
    for rank, position in [
        (64, 1),
        (69_999, 0),
        (5, 2),
        (64, 3),
        (4096, 4),
        (63, 4),
        (0, 5),
    ]:
        queue.push(rank, position)
    assert list(queue.drain(current_ranks)) == [5, 1, 3, 4, 0]
    assert list(queue.drain(current_ranks)) == []


def test_cache_eviction_does_not_change_results():
    cache = WordCache(lambda words: [word.upper() for word in words], capacity=100)
    texts = [" ".join(f"w{n}" for n in range(start, start + 9)) for start in range(20)]
    for text in texts:
        assert cache.encode(pa.array([text])).to_pylist() == [text.upper().encode()]


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark, codec, both):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    encoded_df = docs_df.select(
        "text",
        codec.encode("text").alias("ids"),
        codec.round_trip("text").alias("trip"),
    )
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()

    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert unpacked(row.ids) == both[1].encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
        assert tuple(row.trip) == (row.ids, row.decoded)
    assert "Exchange" not in explain_plan(encoded_df)


def test_invalid_utf8_is_encoded_as_replacement_character(spark, codec):
    # These bytes are intentionally invalid UTF-8.
    invalid_text = lit(b"a\xffb").cast("string")
    assert (
        spark.range(1).select(codec.round_trip(invalid_text)).first()[0].decoded
        == "a�b".encode()
    )


def test_decode_treats_null_as_empty_and_rejects_unknown_ids(spark, codec):
    assert spark.range(1).select(codec.decode(lit(None))).first()[0] == b""
    with pytest.raises(PythonException):
        spark.range(1).select(codec.decode(lit(b"\xff" * 4))).collect()


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        create_documents_df(spark, []).select(codec.round_trip("text")).collect() == []
    )
