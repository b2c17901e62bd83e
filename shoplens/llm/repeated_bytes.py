"""Remove every long byte string that occurred earlier in the collection.

The question is which positions start a string of ``LENGTH`` bytes that also
starts earlier. As in suffix sorting by prefix doubling, positions are compared by
names of ever longer prefixes, and a position leaves as soon as its name is
unique or the full length is reached. Two things keep the table small:

* Only sampled positions are named at first: of the short strings inside each
  full-length string the one with the smallest hash. Equal strings sample the same
  place, so neighbouring positions that sample one place travel together as a *stretch*.
* A stretch is compared by two names, that of the bytes which all its strings
  share and that of all bytes it touches. If the first is unique, nothing in
  the stretch repeats; if the second occurred earlier, everything does. Only
  other stretches are cut smaller and compared again, down to single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.words import column_bytes, mix, small_batches, span_hashes
from shoplens.session import materialize

LENGTH = 100
_STRETCHES = (77, 16, 1)  # most strings in a stretch, by round
_PLACE_BITS = 20
_STEP = (1 << _PLACE_BITS) - 4 * LENGTH
_ROW = "id long, at int, n int, lead int, core long, whole long"


def _sampled_places(data: np.ndarray, length: int, width: int) -> np.ndarray:
    """For each start of a string of ``length`` bytes, the place sampled from its first ``width`` positions."""
    part = length - width + 1
    starts = np.arange(len(data) - part + 1)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    best = (span_hashes(data, starts, starts + part) & ~low) | starts.astype(np.uint64)
    n, reach = len(data) - length + 1, 1
    while 2 * reach <= width:
        best, reach = np.minimum(best[:-reach], best[reach:]), 2 * reach
    return (np.minimum(best[:n], best[width - reach : width - reach + n]) & low).astype(np.int64)


def _cut(data: np.ndarray, at: np.ndarray, n: np.ndarray, lead: np.ndarray, size: int, length: int) -> tuple[np.ndarray, ...]:
    """Cut stretches into ones of at most ``size`` strings and name them.

    A stretch starts at ``at``, holds ``n`` strings and samples the place
    ``at + lead``. Cuts are made at fixed distances from that place, so equal
    strings always end up in stretches that correspond. Returns the number of the old stretch and
    ``at``, ``n``, ``lead``, ``core`` and ``whole`` of the new ones.
    """
    first, last = (lead - n + 1) // size, lead // size
    parts = last - first + 1
    old = np.repeat(np.arange(len(at)), parts)
    block = first[old] + np.arange(len(old)) - np.repeat(np.cumsum(parts) - parts, parts)
    place = (at + lead)[old]
    high = np.minimum(lead[old], (block + 1) * size - 1)
    low = np.maximum((lead - n + 1)[old], block * size)
    start, stop = place - high, place - low + length
    core = span_hashes(data, place - block * size, place - (block + 1) * size + 1 + length)
    whole = span_hashes(data, start, stop)
    if size == 1:  # one string: two overlapping halves name it together
        half = np.uint64(0x9E3779B97F4A7C15)
        core = mix(span_hashes(data, start, start + 64) * half + span_hashes(data, start + length - 64, stop))
    tag = block.astype(np.uint64) + np.uint64(1)
    shape = (high * 4096 + low).astype(np.uint64) + np.uint64(1)
    return old, start, high - low + 1, high, mix(core + tag), mix(whole + mix(shape))


def _first_round(length: int, size: int):
    """Arrow function: documents -> named stretches."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _STEP):
            data, rows = column_bytes(batch.column("text"))
            for begin in range(0, len(data) - length + 1, _STEP):
                part = data[begin : begin + _STEP + length - 1]
                place = _sampled_places(part, length, size)
                row = np.searchsorted(rows, begin + np.arange(len(place)), side="right") - 1
                inside = np.flatnonzero(begin + np.arange(len(place)) + length <= rows[row + 1])
                if not len(inside):
                    continue
                place, row = place[inside], row[inside]
                new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(row, prepend=-1) != 0))
                at, n = inside[new], np.diff(new, append=len(inside))
                old, at, n, lead, core, whole = _cut(part, at, n, place[new] - at, size, length)
                row = row[new][old]
                ids = batch.column("id").take(pa.array(row))
                numbers = [pa.array(x.astype(np.int32)) for x in (at + begin - rows[row], n, lead)]
                names = [pa.array(x.view(np.int64)) for x in (core, whole)]
                yield pa.RecordBatch.from_arrays([ids, *numbers, *names], ["id", "at", "n", "lead", "core", "whole"])

    return name


def _next_round(length: int, size: int):
    """Arrow function: stretches with their bytes -> smaller named stretches, with their bytes."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "bytes", 1 << 20):
            data, rows = column_bytes(batch.column("bytes"))
            n, lead, place = (np.asarray(batch.column(c)).astype(np.int64) for c in ("n", "lead", "at"))
            old, at, n, lead, core, whole = _cut(data, rows[:-1], n, lead, size, length)
            numbers = [pa.array(x.astype(np.int32)) for x in (place[old] + at - rows[old], n, lead)]
            names = [pa.array(x.view(np.int64)) for x in (core, whole)]
            text = data.tobytes()
            own = [text[a:b] for a, b in zip(at.tolist(), (at + n - 1 + length).tolist())] if size > 1 else [None] * len(at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(old)), *numbers, *names, pa.array(own, pa.binary())],
                ["id", "at", "n", "lead", "core", "whole", "bytes"],
            )

    return name


def _stretch_bytes(length: int):
    """Arrow function: texts with the stretches found in them -> one row per stretch, with its bytes."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, rows = column_bytes(batch.column("text"))
            spans = batch.column("stretches")
            at, n, lead = (x.cast(pa.int64()).to_numpy() for x in spans.flatten().flatten())
            row = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(spans.offsets)))
            start, text = rows[row] + at, data.tobytes()
            own = [text[a:b] for a, b in zip(start.tolist(), (start + n - 1 + length).tolist())]
            numbers = [pa.array(x.astype(np.int32)) for x in (at, n, lead)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), *numbers, pa.array(own, pa.binary())], ["id", "at", "n", "lead", "bytes"]
            )

    return take


def _settle(stretches: DataFrame) -> DataFrame:
    """Keep the stretches that are later copies (``later``) and those that are still undecided."""
    alike = Window.partitionBy("core")
    first = F.first(F.struct("id", "at")).over(Window.partitionBy("core", "whole").orderBy("id", "at"))
    named = stretches.withColumn("differ", F.min("whole").over(alike) != F.max("whole").over(alike))
    named = named.withColumn("later", first != F.struct("id", "at"))
    return materialize(named.filter("later or differ").drop("core", "whole", "differ"))


def _remover(length: int):
    """Arrow function: texts and their repeated stretches -> what is left of each text."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, rows = column_bytes(batch.column("text"))
            spans = batch.column("spans")
            at, n = (x.cast(pa.int64()).to_numpy() for x in spans.flatten().flatten())
            row = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(spans.offsets)))
            change = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(change, rows[row] + at, 1)
            np.add.at(change, rows[row] + at + n - 1 + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = rows[:-1][rows[:-1] < len(data)]
            opens[heads] = gone[heads]
            removed, runs = (np.diff(np.concatenate([[0], np.cumsum(x)])[rows]) for x in (gone, opens))
            left = data[~gone].tobytes()
            ends = rows - np.concatenate([[0], np.cumsum(removed)])
            digests = [hashlib.sha256(left[a:b]).hexdigest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x.astype(np.int64)) for x in (np.diff(rows), removed, runs)), pa.array(digests, pa.string())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return remove


def repeated_stretches(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Stretches of strings that start earlier too: ``id``, ``at`` (byte of the first start) and ``n`` (number of starts).

    ``docs`` has the columns ``id`` and ``text``.
    """
    sizes = [min(size, length - 8) for size in _STRETCHES]
    found = _settle(docs.mapInArrow(_first_round(length, sizes[0]), _ROW))
    later = [found.filter("later")]
    per_doc = found.filter("not later").groupBy("id").agg(F.collect_list(F.struct("at", "n", "lead")).alias("stretches"))
    open_ = materialize(
        docs.join(per_doc, "id").select("id", "text", "stretches").mapInArrow(
            _stretch_bytes(length), "id long, at int, n int, lead int, bytes binary"
        )
    )
    for size in sizes[1:]:
        found = _settle(open_.mapInArrow(_next_round(length, size), _ROW + ", bytes binary"))
        later.append(found.filter("later"))
        open_ = found.filter("not later")
    spans = later[0].select("id", "at", "n")
    for more in later[1:]:
        spans = spans.union(more.select("id", "at", "n"))
    return spans


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document: the id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` of what stays.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    earlier: in a document with a smaller id, or further left in the same one.
    Strings are judged on the texts as they came, and matches never cross
    documents. Null counts as empty, and texts shorter than ``length`` stay whole. Rows
    repeated under one id count as one document; rows without an id are left
    out; an empty table gives an empty result; other columns are ignored.
    """
    if length < 64:
        raise ValueError("strings of fewer than 64 bytes are not supported")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).filter("id is not null")
    spans = repeated_stretches(texts, length).groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("spans"))
    none = F.array().cast("array<struct<at:int,n:int>>")
    joined = texts.join(spans, "id", "left").select("id", "text", F.coalesce("spans", none).alias("spans"))
    left = joined.mapInArrow(_remover(length), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return left.withColumnRenamed("id", id_col)
