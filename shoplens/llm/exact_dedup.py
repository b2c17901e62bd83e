"""Exact duplicates through an extendible-hash index kept in shared files.

Every different text has one index entry: its 64-bit fingerprint, its digest,
the row that stays and the number of copies. Entries are dealt to buckets by
the leading bits of the fingerprint. The directory starts with few bits and
doubles; only buckets that are still overfull split at each doubling, so a
bucket's files stay bounded however uneven the fingerprints are. Texts that
share a fingerprint are chained in one bucket and are told apart by their
bytes, never by the fingerprint alone.

Only DataFrame functions are used. Copies are merged within each task before
anything is shuffled, so a text that fills a third of the table costs no more
than a rare one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.sizing import broadcast_if_small
from shoplens.session import materialize

BUCKET_ENTRIES = 1_000_000
_SPARE_DOUBLINGS = 3


def _cell(depth: int) -> Column:
    """The leading ``depth`` bits of the fingerprint."""
    return F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")


def bucket_directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """Directory of the index: ``cell`` (leading bits), its ``bucket`` and the bucket's own ``depth``.

    Returns the directory and its number of bits. A bucket is the longest run
    of cells that share leading bits and hold at most ``bucket_entries``
    entries. Where a cell at the last doubling is still overfull it stays one bucket.
    """
    least = max(0, math.ceil(math.log2(max(1, entries.count() / bucket_entries))))
    bits = least + _SPARE_DOUBLINGS
    cells = entries.groupBy(_cell(bits).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    depth = F.lit(bits)
    for shorter in range(bits - 1, -1, -1):
        block = F.shiftright("cell", bits - shorter)
        cells = cells.withColumn(f"_n{shorter}", F.sum("n").over(Window.partitionBy(block)))
        depth = F.when(F.col(f"_n{shorter}") <= bucket_entries, shorter).otherwise(depth)
    depth = depth.cast("int")
    bucket = F.expr("shiftleft(shiftright(cell, {0} - depth), {0} - depth)".format(bits))
    return cells.select("cell", depth.alias("depth")).select("cell", "depth", bucket.alias("bucket")), bits


def build_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """Write the index of ``docs`` and return it.

    One row per different text: ``bucket``, ``depth``, ``fingerprint``,
    ``chain`` (place among texts of the same fingerprint, from 0),
    ``text_sha256``, ``keep_id`` (largest id) and ``group_size``.
    A null text counts as an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    different = (
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .groupBy(F.xxhash64("text").alias("fingerprint"), "text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    entries = materialize(
        different.select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    directory, bits = bucket_directory(entries, bucket_entries)
    chain = F.row_number().over(Window.partitionBy("fingerprint").orderBy("text_sha256")) - 1
    placed = entries.withColumn("chain", chain).withColumn("cell", _cell(bits))
    placed = placed.join(broadcast_if_small(directory), "cell").drop("cell")
    return materialize(placed.repartitionByRange("bucket", "fingerprint"))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """One row per document: which row stays among the documents of the same text.

    Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    Texts are compared as they are. Among copies the row with the largest id
    stays. A null text counts as empty; an empty table gives an empty result.
    Rows repeated under one id count as copies and share one decision. Other columns are ignored.
    """
    index = build_index(docs, id_col, text_col, bucket_entries)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("_id"), F.xxhash64(text).alias("fingerprint"), F.sha2(text, 256).alias("text_sha256")
    )
    found = rows.join(index, ["fingerprint", "text_sha256"])
    return found.select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the copies; all columns stay as they are.

    Of each text, the rows with the largest id stay. Nulls count as empty texts. An id may stand on rows of several
    texts: each text is decided by itself.
    """
    found = exact_duplicates(docs, id_col, text_col)
    dropped = materialize(found.filter(~F.col("kept")).select(F.col(id_col).alias("_dropped"), F.col("text_sha256").alias("_sha256")))
    same_text = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256) == dropped["_sha256"]
    return docs.join(dropped, (docs[id_col] == dropped["_dropped"]) & same_text, "left_anti")
