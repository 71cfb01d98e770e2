"""Corpus pipeline from raw documents to token ids: filter, deduplicate, sample and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.llm.exact_dedup import exact_duplicates
from smeltery.llm.near_dedup import near_duplicates
from smeltery.llm.quality import ACCEPTED_SCORE, fit_quality_model
from smeltery.llm.queries import encode_documents, sample_balanced_documents, read_table
from smeltery.llm.survivors import drop_duplicates
from smeltery.session import materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null, empty and blank texts."""
    return docs.filter(fit_quality_model(docs).score("text") >= ACCEPTED_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the largest id per group. Repeated rows collapse to one."""
    return drop_duplicates(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per cluster.

    Texts are linked at a five-word shingle similarity threshold of 0.8. All texts without words
    are retained, and repeated rows collapse to one.
    """
    return drop_duplicates(docs, near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens with equal source weights. Null counts as a source or language."""
    return sample_balanced_documents(docs).filter("sampled").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row, with digests of the ids and decoded text. Null text has no ids."""
    return encode_documents(docs)


STAGES = [
    ("quality", drop_junk),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
