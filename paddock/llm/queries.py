"""The operators applied to a folder of tables with production settings.

Each function takes a session and the folder that holds ``documents.parquet``
and its companions, and returns one row per document (or per search result).
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    alignment,
    byte_bpe,
    decontamination,
    language_model,
    mixing,
    nearest,
    pseudonyms,
    quality,
    ranked_search,
    simhash,
    substrings,
    toxicity,
)

#: Session setting that holds the secret key of the pseudonyms. The fallback is for trials only.
KEY_SETTING, TRIAL_KEY = "spark.paddock.pseudonymKey", "trial"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> bytes:
    """The content of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def pseudonym_key(spark: SparkSession) -> str:
    """The key that the session names; without one, a known key and a warning."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(f"{KEY_SETTING} is not set: anyone can undo pseudonyms made with the trial key", stacklevel=2)
    return key or TRIAL_KEY


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, personal numbers, dates and addresses replaced by linked pseudonyms."""
    return pseudonyms.pseudonymise(_table(spark, folder, "documents"), pseudonym_key(spark))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the word windows that earlier documents hold."""
    return substrings.digest(substrings.remove_repeats(_table(spark, folder, "documents")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix takes of each document, and when it comes."""
    return mixing.digest(mixing.mix(_table(spark, folder, "documents")))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every 20th vector with all others."""
    rows = _table(spark, folder, "embeddings") \
        .select("vec_id", nearest.integer_vector(F.col("embedding")).alias("vector"))
    return nearest.top_k(rows, F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document, learnt outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    voters = quality.fit(documents, _table(spark, folder, "labels"), ~quality.held_out())
    return quality.digest(quality.score_quality(documents, voters))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score per document, learnt outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit(documents, _table(spark, folder, "labels"), ~toxicity.held_out())
    return toxicity.digest(toxicity.score_toxicity(documents, model))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and in which items'."""
    return decontamination.digest(decontamination.find_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document by a language model of the others."""
    return language_model.digest(language_model.fit_and_score(
        _table(spark, folder, "documents"), ~language_model.held_out()))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.digest(simhash.near_duplicates(_table(spark, folder, "documents")))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as byte-level BPE tokens, and decoded from these again."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    return byte_bpe.digest(byte_bpe.decode(byte_bpe.encode(_table(spark, folder, "documents"), ranks), ranks))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document."""
    return alignment.digest(alignment.align(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
                                            _tokenizer("piece_bpe_32k.model")))
