"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept. `run` writes
each result to the session's shared checkpoint folder and reads it again, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import language, mixing, near_duplicates, packing
from dimforge.llm.anonymize import anonymize
from dimforge.llm.queries import default_tokenizer, surrogate_key
from dimforge.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labels know; those without a letter, or
    that look like none of the languages, go. Without any label there is nothing
    to compare with, so all documents with letters stay."""
    network = language.learn_languages(docs, F.lit(True))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, network)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.3)).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, words=5, percent=80)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with surrogates for personal data; n_chars follows the text."""
    clean = anonymize(docs, surrogate_key())
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        clean = clean.withColumn("n_chars", F.when(F.col("n_replaced") > 0, length).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def mixed_stream(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents sorted into a stream that mixes the sources evenly, with their
    places in it."""
    return mixing.mix_sources(docs).drop("mix_block").orderBy("mix_slot", "mix_offset")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, which
    follow the mixed stream."""
    return packing.pack_stream(docs, default_tokenizer(), 2048)


STAGES = [
    ("language", known_languages),
    ("near duplicates", distinct_texts),
    ("personal data", without_personal_data),
    ("source mix", mixed_stream),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents` in `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
