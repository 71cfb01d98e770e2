"""Tests for token records: binary format, ordering and write/read round trips."""

import struct
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from smeltery.llm.queries import WORD_TOKENIZER
from smeltery.llm.token_records import (
    CorruptRecord,
    TokenizerConfig,
    encode_frame,
    read_records,
    read_shuffled,
    unframe,
    write_records,
)
from smeltery.llm.word_cache import resolve_tokenizer_path
from tests.helpers import as_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def wordwise():
    return TokenizerConfig.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER), end_id=2, wordwise=True
    )


@pytest.fixture
def written(spark, tmp_path, wordwise, many_tasks):
    rows = [(n, generate_text(Random(n), n % 30)) for n in range(600)]
    write_records(
        create_documents_df(spark, rows), str(tmp_path / "a folder"), wordwise
    )
    return tmp_path / "a folder"


def test_frame_matches_documented_layout():
    def masked_crc(data: bytes) -> int:
        crc = zlib.crc32(data)
        return ((crc >> 15) + (crc << 17) + 0xA282EAD8) & 0xFFFFFFFF

    fields = struct.unpack("<QI3sI", encode_frame(b"abc"))
    assert fields == (3, masked_crc(struct.pack("<Q", 3)), b"abc", masked_crc(b"abc"))


def test_detects_bit_flips_and_truncated_frames():
    frame = encode_frame(b"abc")
    # The frames are corrupted on purpose.
    bit_flipped = [
        frame[:i] + bytes([frame[i] ^ 1]) + frame[i + 1 :] for i in range(len(frame))
    ]
    for corrupted in [*bit_flipped, *(frame[:i] for i in range(len(frame)))]:
        with pytest.raises(CorruptRecord):
            unframe(corrupted)
    assert unframe(frame) == b"abc"


@pytest.mark.parametrize("end_id, is_wordwise", [(2, True), (70_000, False)])
def test_records_match_reference_tokenizer_in_doc_id_order(
    spark, tmp_path, many_tasks, end_id, is_wordwise
):
    rng = Random(0)
    alphabet = "aAbsté1 \n\t.,'! \u0085́—東İ"
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=40)) for _ in range(500)),
    ]
    rows = [
        (None, "no id"),
        *[(-5, "twice")] * 2,
        *((n * 2**33, t) for n, t in enumerate(texts)),
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, rng.sample(rows, len(rows)))
    )
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_records(
        docs, str(tmp_path), TokenizerConfig.from_file(path, end_id, is_wordwise)
    )

    tokenizer = Tokenizer.from_file(path)
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    records = read_records(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in records] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in records] == expected_ids
    assert [row.start for row in records] == list(
        accumulate(map(len, expected_ids[:-1]), initial=0)
    )
    assert (
        len(list(tmp_path.glob("*.records"))) == len(list(tmp_path.glob("*.index"))) > 1
    )


def test_shuffled_read_returns_all_records_in_seeded_order(spark, written):
    baseline, same_seed, other_seed = (
        read_shuffled(spark, str(written), seed).collect() for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed
    assert as_multiset(baseline) == as_multiset(
        read_records(spark, str(written)).drop("start")
    )
    assert abs(np.corrcoef(range(600), [row.doc_id for row in baseline])[0, 1]) < 0.15


def test_read_ignores_orphaned_task_output_but_raises_on_corruption(spark, written):
    # Both files are corrupted on purpose.
    (written / "tokens-000000-lost.records").write_bytes(b"half a rec")
    assert read_records(spark, str(written)).count() == 600

    records_path = next(written.glob("*.index")).with_suffix(".records")
    records_path.write_bytes(records_path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        read_records(spark, str(written)).collect()


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, tmp_path, wordwise
):
    write_records(create_documents_df(spark, []), str(tmp_path), wordwise)
    assert read_records(spark, str(tmp_path)).collect() == []
    assert read_shuffled(spark, str(tmp_path), 0).collect() == []
    with pytest.raises(FileExistsError):
        write_records(create_documents_df(spark, [(1, "a")]), str(tmp_path), wordwise)
