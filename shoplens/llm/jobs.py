"""Jobs that run the text operators over the tables of one folder.

Each function takes a session and the folder that holds ``documents.parquet``
and its companions. Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import leaked_items
from shoplens.llm.exact_dedup import exact_duplicates
from shoplens.llm.fuzzy_passages import shared_passages
from shoplens.llm.html_text import fit_tagger, main_text
from shoplens.llm.labelled_pages import labelled_pages
from shoplens.llm.ngram_join import similar_documents
from shoplens.llm.packing import pack_documents
from shoplens.llm.repeated_bytes import remove_repeated_bytes
from shoplens.llm.sharding import shard_documents
from shoplens.llm.suffix_tree import score_texts
from shoplens.llm.token_alignment import align_tokenizers
from shoplens.llm.token_counts import greedy_token_counts
from shoplens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """Path of the lower-case tokenizer with word ends."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_level_tokenizer() -> str:
    """Path of the byte-level tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_tokenizer() -> str:
    """Path of the sentence-piece model."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(part: int, id_col: str = "doc_id") -> Column:
    """Whether a row is in one of five parts that depend on its id alone."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == part


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """Fit on the labelled rows outside the held-out part."""
    return fit_toxicity(docs, read_table(spark, folder, "labels").filter(~fold(0)))


def run_leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, in any order of its parts, with the part covered."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of near copies of every document."""
    return similar_documents(read_table(spark, folder, "documents"))


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays among those with the same text."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with a fifth of the ids held out of the fit."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, docs, folder))
    return scored.select("doc_id", fold(0).alias("held_out"), "score", "predicted", "evidence")


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    return pack_documents(read_table(spark, folder, "documents"), word_tokenizer())


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return greedy_token_counts(read_table(spark, folder, "documents"), word_tokenizer())


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, folder, "pages"), fit_tagger(labelled_pages()))


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs, docs.filter(~fold(1)))
    return scored.select("doc_id", fold(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that occurred earlier."""
    return remove_repeated_bytes(read_table(spark, folder, "documents"))


def run_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, with at most small changes."""
    return shared_passages(read_table(spark, folder, "documents"))


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, with a checksum of the groups."""
    docs = read_table(spark, folder, "documents")
    found = align_tokenizers(docs, byte_level_tokenizer(), piece_tokenizer(), whole_groups=False)
    return found.withColumnRenamed("groups", "groups_sha256")


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document after a uniform shuffle into eight shards."""
    return shard_documents(read_table(spark, folder, "documents"))
