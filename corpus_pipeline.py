"""From raw documents to packed training sequences, in stages that each read what the one before has written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm import lines, mixing, near, packing, toxicity
from leadscope.llm.examples import training_labels
from leadscope.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    index = toxicity.fit(docs, training_labels(labels, "toxic"))
    return toxicity.keep_clean(docs, index, below=0.3)


def drop_site_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return lines.drop_boilerplate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return near.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as a 5 : 2 : 1 mix of the sources takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents with their place in sequences of 1024 tokens, token ids included."""
    return packing.pack(packing.pieces(docs, packing.default_tokenizer(), with_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_site_lines),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`; what each returns is written to a new folder in the shared one and read again."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        found = stage(spark, docs, root)
        found.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(found.schema).parquet(f"{folder}/{number}")
    return docs
