"""Turn raw documents into packed training sequences.

Each stage takes what the one before it kept. All but the last return documents
with their columns unchanged; the last returns the place of every piece of text
in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.decontamination import drop_leaking_documents
from shoplens.llm.exact_dedup import drop_exact_duplicates
from shoplens.llm.jobs import read_table, toxicity_model, word_tokenizer
from shoplens.llm.ngram_join import drop_similar_documents
from shoplens.llm.packing import pack_documents
from shoplens.llm.toxicity import drop_toxic_documents
from shoplens.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that resemble toxic examples."""
    return drop_toxic_documents(docs, toxicity_model(spark, docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return drop_similar_documents(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents that are left in sequences of 2048 tokens."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
