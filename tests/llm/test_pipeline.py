"""Tests for each corpus pipeline stage, including edge-case and empty input."""

from random import Random

import pytest

import corpus_pipeline
from tests.helpers import as_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)


def table(spark, rows):
    return create_df(
        spark,
        DDL,
        [(n, text, "en", "big" if (n or 0) % 4 else None, None) for n, text in rows],
    )


def ids(df):
    return sorted(row.doc_id for row in df.select("doc_id").collect())


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, tmp_path):
    rng = Random(0)
    clean_texts = [generate_text(rng, 100) for _ in range(400)]
    # Synthetic spam, an exact duplicate of the first text and a near-duplicate of the second.
    injected_texts = [
        *(f"{n} BUY!! NOW!! " * 30 for n in range(20)),
        clean_texts[0].lower(),
        replace_random_words(rng, clean_texts[1], 1),
    ]
    docs = table(spark, enumerate([*clean_texts, *injected_texts]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    expected_ids_by_stage = {
        "quality": [*range(400), 420, 421],
        "exact_dedup": [*range(1, 400), 420, 421],
        "near_dedup": [*range(1, 400), 420],
    }
    for name, expected_ids in expected_ids_by_stage.items():
        docs = STAGES[name](spark, docs, str(tmp_path))
        assert (ids(docs), docs.dtypes) == (expected_ids, table(spark, []).dtypes)
        docs = create_df(spark, DDL, docs.collect())

    mixed_df = STAGES["mix_sources"](spark, docs, str(tmp_path))
    assert dict(mixed_df.groupBy("source").count().collect()) == pytest.approx(
        {"big": 100, None: 100}, abs=25
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert ids(encoded_df) == ids(mixed_df)
    assert (
        encoded_df.join(mixed_df, "doc_id")
        .filter("decoded_sha256 != sha2(text, 256)")
        .isEmpty()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, "Said twice."), (None, "Has no id.")] * 2,
        (50, "Same id."),
    ]
    docs = add_conflicting_columns(table(spark, rows))
    result = STAGES[name](spark, docs, "")

    if name == "byte_pair_encoding":
        assert as_multiset(result.select("doc_id")) == as_multiset(
            docs.select("doc_id")
        )
    else:
        assert result.columns == docs.columns and as_multiset(result) < as_multiset(
            docs
        )
    if name.endswith("dedup"):
        assert as_multiset(
            result.filter("text LIKE '%.'").select("doc_id", "text")
        ) == as_multiset(rows[-3:])
    assert STAGES[name](spark, table(spark, []), "").collect() == []
