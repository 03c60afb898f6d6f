"""Jobs over whole tables: each takes (spark, data_dir), the folder that holds
the tables as Parquet, and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import (anonymize, language, licenses, markov, mixing, near_duplicates, nearest,
                          packing, sharding, similar_vectors, source_terms, token_files)
from dimforge.session import checkpoint_root, run_id


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(n: int):
    """Which of n folds a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def surrogate_key() -> str:
    """The secret in SURROGATE_KEY, or a new one for this run alone."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, as linked groups."""
    return similar_vectors.similar_vectors(_table(spark, data_dir, "embeddings"), cosine=0.98)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), default_tokenizer(), 2048)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a stream that mixes the sources evenly."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "mix_block", "mix_slot", "mix_offset")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth is held out of training."""
    return markov.score_texts(_table(spark, data_dir, "documents"), _remainder(10) == 0)


def anonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by surrogates."""
    return anonymize.anonymize(_table(spark, data_dir, "documents"), surrogate_key())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, with shards of bounded size."""
    return sharding.shard_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "doc_bytes", "shard", "volume", "shard_bytes")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by the similarity of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=80)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    network = language.learn_languages(docs, ~held_out)
    return language.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"),
                                       network).drop("text")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in the documents, with coverage and place."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of each source differ from those of the other sources."""
    return source_terms.source_divergence(_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written to compressed files and read back:
    place, number and checksum of each document's ids."""
    path = f"{checkpoint_root(spark)}/tokens/{run_id()}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(_table(spark, data_dir, "documents"), tokenizer, path, end_id=2)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
