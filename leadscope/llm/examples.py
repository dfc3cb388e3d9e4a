"""Labelled examples to learn from: folds by document id, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo `parts`."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def training_labels(labels: DataFrame, name: str) -> DataFrame:
    """doc_id and label (column `name`) of the labelled documents outside the held-out fold, 2 of 4."""
    return labels.where(fold(4) != 2).select("doc_id", F.col(name).cast("int").alias("label"))


def chosen(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """id, label and text of at most `most` labelled documents, chosen by a hash of their id.

    The sample is drawn from the labels alone and, being bounded, is broadcast: no text moves. Null texts count as empty.
    """
    sample = labels.where("label IS NOT NULL").orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id", "label").limit(most)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id").select(
        F.col("doc_id").alias("id"), "label", "text"
    )
