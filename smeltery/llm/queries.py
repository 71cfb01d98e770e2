"""One query per corpus operator, over the ``documents``, ``labels`` and ``embeddings`` tables.

Each query applies its operator to a full table in ``data_dir``. Large outputs are summarised as
counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from smeltery.llm.bpe import BytePairCodec
from smeltery.llm.exact_dedup import exact_duplicates
from smeltery.llm.language import fit_language_model
from smeltery.llm.mixing import BALANCED_TARGETS, fit_mixture, infer_topic, word_count
from smeltery.llm.near_dedup import near_duplicates
from smeltery.llm.quality import ACCEPTED_SCORE, fit_quality_model
from smeltery.llm.sharding import write_shards
from smeltery.llm.shingles import Similarity
from smeltery.llm.token_records import TokenizerConfig, read_records, write_records
from smeltery.llm.top_k import quantize, top_k
from smeltery.llm.toxicity import fit_toxicity_model
from smeltery.llm.word_cache import resolve_tokenizer_path
from smeltery.session import scratch_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and read back their offsets, lengths and checksums."""
    path = scratch_path(spark, "records")
    config = TokenizerConfig.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER), end_id=2, wordwise=True
    )
    write_records(read_table(spark, data_dir, "documents"), path, config)
    return read_records(spark, path).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by quantized inner product for every 50th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", quantize("embedding", 256).alias("embedding"))
    neighbours = top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
    return neighbours.withColumnRenamed("candidate_id", "vec_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id retained for that group."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    return encode_documents(read_table(spark, data_dir, "documents")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold(4) == 2
    model = fit_toxicity_model(docs, labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.3).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and flag for a source-balanced 50% token sample."""
    return sample_balanced_documents(read_table(spark, data_dir, "documents")).drop(
        "text", "document"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each document based on a weakly supervised quality score."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", fit_quality_model(docs).score("text").alias("score"))
    return scored.withColumn("kept", col("score") >= ACCEPTED_SCORE)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score", "guess.family"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with shingle similarity of at least 0.85."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(threshold=0.85)
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into 24 shuffled shards of equal row counts, and read them back."""
    docs = read_table(spark, data_dir, "documents")
    return write_shards(docs, scratch_path(spark, "shards"), shards=24).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def encode_documents(docs: DataFrame) -> DataFrame:
    """Encode documents as multilingual token ``ids``, with digests of the ids and decoded text."""
    codec = BytePairCodec(resolve_tokenizer_path(MULTILINGUAL_RANKS))
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).selectExpr(
        "doc_id",
        "octet_length(coded.ids) div 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
        "coded.ids",
    )


def sample_balanced_documents(docs: DataFrame) -> DataFrame:
    """Sample half the tokens, balancing sources and upweighting rare languages and topics.

    Returns each row's stratum, ``n_tokens``, ``probability`` and ``sampled``, plus the original row
    as ``document``.
    """
    df = docs.select(
        "doc_id",
        "text",
        "source",
        "lang",
        infer_topic("text").alias("topic"),
        word_count("text").alias("n_tokens"),
        struct("*").alias("document"),
    )
    return fit_mixture(df, BALANCED_TARGETS, col("n_tokens"), budget=0.5).draw(df)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
