"""Bounded, repeatable samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column, most: int) -> DataFrame:
    """doc_id, text and label of at most ``most`` documents with a 0 or 1 in ``label``.

    ``learn`` says over doc_id which labels may be used. The ids are chosen
    by hash, so the sample is the same in every run. Labels that repeat a
    doc_id count once, as the larger.
    """
    chosen = labels.where(learn & F.col(label).isin(0, 1)).groupBy("doc_id") \
        .agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])


def some_documents(documents: DataFrame, most: int) -> DataFrame:
    """doc_id and text of at most ``most`` documents, chosen by the hash of their id."""
    chosen = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
