"""Pack tokenised documents into sequences of a fixed length, wasting as little as possible.

Packing needs only the lengths. Spark counts the pieces of each length; a plan
over those at most ``capacity`` counts says which lengths share a sequence and
how often; then every piece looks up its place by its length and its rank
among pieces of that length. The plan fills the gap beside each long piece
exactly where one, two or three available lengths add up to it, and by best fit otherwise.
"""

from __future__ import annotations

import os
import sys
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.words import small_batches
from shoplens.session import materialize

CAPACITY = 2048
END_ID = 0
_CACHED_CHUNKS = 400_000
_CHUNKS_A_CALL = 1000
_END_SLOT = 0  # the slot of the id that closes a text
_MARKS = ".,;:!?%*$#()"


def _letter_then_mark(tokenizer) -> str:
    """Pattern of the places between a letter and a punctuation mark where a text may be cut.

    The tokenizer's normaliser turns some letters into a letter and a combining mark,
    which then belongs to the punctuation after it. No text is cut behind those.
    """
    letters = (chr(c) for c in range(sys.maxunicode + 1) if chr(c).isalpha())
    normal = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    open_ended = "".join(x for x in letters if not normal(x)[-1:].isalpha())
    return rf"([^\PL{open_ended}])([{_MARKS}])"


class ChunkIds:
    """Token ids of whole texts, tokenising each different chunk only once.

    Chunks end at white space and between a letter and a punctuation mark.
    Right for tokenizers that never join characters there, such as those that
    split text into words first.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])  # no chunk holds a line break
        self.between = self.tokenizer.token_to_id("\n")
        self.cut = _letter_then_mark(self.tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {"\n": _END_SLOT}
        self.ids, self.starts = array("I", [END_ID]), array("q", [0, 1])

    def _learn(self, words: list[str]) -> None:
        """Tokenise new chunks, many in one call, and remember their ids."""
        for begin in range(0, len(words), _CHUNKS_A_CALL):
            own = words[begin : begin + _CHUNKS_A_CALL]
            found = self.tokenizer.encode_batch_fast(["\n".join(own) + "\n"], add_special_tokens=False)[0]
            ids = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(ids == self.between)
            self.slots.update(zip(own, range(len(self.slots), len(self.slots) + len(own))))
            self.starts.frombytes((len(self.ids) + ends - np.arange(len(ends))).astype(np.int64).tobytes())
            self.ids.frombytes(ids[ids != self.between].tobytes())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text closed by ``END_ID``, and the offsets of the texts."""
        if len(self.slots) > _CACHED_CHUNKS:
            self._forget()
        apart = pc.replace_substring_regex(pc.fill_null(texts, ""), self.cut, r"\1 \2")
        chunks = pc.ascii_split_whitespace(apart)
        coded = pc.dictionary_encode(chunks.flatten())
        words = coded.dictionary.to_numpy(zero_copy_only=False)
        self._learn([w for w in words if w not in self.slots])
        slots = np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))[np.asarray(coded.indices)]
        ends = np.asarray(chunks.offsets)[1:] - chunks.offsets[0].as_py()
        slots = np.insert(slots, ends, _END_SLOT)
        known = pa.LargeListArray.from_arrays(np.frombuffer(self.starts, np.int64), np.frombuffer(self.ids, np.uint32))
        found = known.take(pa.array(slots))
        closed = np.append(0, ends + np.arange(1, len(texts) + 1))
        return np.asarray(found.flatten()), np.asarray(found.offsets)[closed]


@lru_cache(maxsize=1)
def _chunk_ids(tokenizer_file: str) -> ChunkIds:
    """One cache for all tasks that a Python worker runs after one another."""
    return ChunkIds(tokenizer_file)


def _cutter(tokenizer_file: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunk_ids(tokenizer_file)
        for batch in small_batches(batches, "text", 1 << 20):
            ids, first = chunks.encode(batch.column("text"))
            pieces = -(-np.diff(first) // capacity)
            row = np.repeat(np.arange(batch.num_rows), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, np.diff(first)[row] - start)
            at = first[row] + start
            data = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), *(pa.array(x) for x in (piece.astype(np.int32), start, length, np.array(sums, np.int64)))],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    return cut


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_cutter(tokenizer_file, capacity), f"id {kind}, piece int, start long, length long, ids_crc32 long")


class GapFiller:
    """Which available lengths add up to a gap, remembered by their sum."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts
        self.known: dict[int, tuple[int, ...]] = {}
        self._index_pairs()

    def _index_pairs(self) -> None:
        """Mark every sum of two available lengths. Marks go stale as lengths run out, so they are checked when used."""
        there = (self.counts > 0).astype(np.float64)
        self.pair_sums = np.convolve(there, there)[: len(there)] > 0.5

    def _available(self, lengths: tuple[int, ...]) -> bool:
        return all(self.counts[x] >= lengths.count(x) for x in lengths)

    def _pair(self, total: int) -> tuple[int, ...] | None:
        """Two available lengths of this sum, the most unequal ones first."""
        small = np.arange(1, total // 2 + 1)
        fits = (self.counts[small] > 0) & (self.counts[total - small] > np.where(2 * small == total, 1, 0))
        return (int(total - small[fits.argmax()]), int(small[fits.argmax()])) if fits.any() else None

    def exact(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that fill ``gap`` exactly."""
        if gap < 1:
            return None
        known = self.known.get(gap)
        if known and self._available(known):
            return known
        found = (gap,) if self.counts[gap] else self._pair(gap)
        found = found or self._triple(gap, 8)
        if not found:
            self._index_pairs()
            found = self._triple(gap, gap)
        if found:
            self.known[gap] = found
        return found

    def _triple(self, total: int, tries: int) -> tuple[int, ...] | None:
        """Three available lengths of this sum, the largest first."""
        fits = (self.counts[:total] > 0) & self.pair_sums[total:0:-1]
        for largest in np.flatnonzero(fits)[::-1][:tries].tolist():
            self.counts[largest] -= 1
            pair = self._pair(total - largest)
            self.counts[largest] += 1
            if pair:
                return (largest, *pair)
        return None


def plan_sequences(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """How often to build a sequence from which lengths, given the number of pieces of each length.

    ``counts[n]`` is the number of pieces of length ``n``; the last index is the
    capacity. Every step uses up one length at least, so the plan has at most
    a few thousand entries however many pieces there are.
    """
    counts = counts.copy()
    capacity, filler, plan = len(counts) - 1, GapFiller(counts), []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            used, gap = [longest], capacity - longest
            counts[longest] -= 1
            while gap:
                more = filler.exact(gap)
                if not more:
                    fitting = np.flatnonzero(counts[: gap + 1])
                    if not len(fitting):
                        break
                    more = (int(fitting[-1]),)
                for x in more:
                    counts[x] -= 1
                used += more
                gap -= sum(more)
            again = min(counts[x] // used.count(x) for x in set(used))
            for x in used:
                counts[x] -= again
            plan.append((int(again) + 1, tuple(used)))
    return plan


def _ranked(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``, the place from 0 among pieces of equal length; a common length is spread over many tasks."""
    n = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["length", "id", "piece", "ids_crc32"]
    placed = materialize(
        pieces.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id())
    )
    sizes = placed.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = sizes.select("length", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    joined = placed.join(materialize(shift), ["length", "part"])
    return joined.select(*pieces.columns, (F.col("place") + F.col("shift")).alias("rank"))


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    Each document is its token ids and a closing id 0; a null or empty text is
    the closing id alone. Only documents longer than ``capacity`` are cut.
    Repeated rows are packed like any others; an empty table gives an empty result; other columns are ignored.
    """
    pieces = materialize(token_pieces(docs, tokenizer_file, id_col, text_col, capacity))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[row["length"]] = row["count"]
    used = np.zeros(capacity + 1, dtype=np.int64)
    places, sequence = [], 0
    for times, lengths in plan_sequences(counts):
        offset = 0
        for x in lengths:
            places.append((x, used[x], sequence, offset))
            used[x] += times
            offset += x
        sequence += times
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 4)
    first_of = np.searchsorted(table[:, 0], np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), dtype=np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for x in np.unique(lengths):
            own = np.flatnonzero(lengths == x)
            part = table[first_of[x] : first_of[x + 1]]
            at = part[np.searchsorted(part[:, 1], ranks[own], side="right") - 1]
            out[own, 0], out[own, 1] = at[:, 2] + ranks[own] - at[:, 1], at[:, 3]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    packed = _ranked(pieces).withColumn("at", place("length", "rank"))
    return packed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
