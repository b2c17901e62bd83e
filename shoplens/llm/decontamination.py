"""Find test passages inside documents by greedy string tiling.

A document leaks a test item if runs of its words cover most of the item, in
whatever order the runs stand. Seeds (short word runs shared by both texts)
say which pairs are worth tiling; then the longest run that both texts still
have unmarked is marked, again and again, until none of the least length is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import mix, small_batches, split_words
from shoplens.session import materialize

LEAST_RUN = 5
_BATCH_BYTES = 1 << 20
COVERAGE = 0.8
BLOCK_BYTES = 16 << 20
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class _RunHashes:
    """Karp-Rabin hashes of all runs of any one length, over words that may still be marked."""

    def __init__(self, words: np.ndarray, places: np.ndarray) -> None:
        steps = np.arange(len(words))
        up = np.multiply.accumulate(np.where(steps == 0, np.uint64(1), _BASE))
        self.down = np.multiply.accumulate(np.where(steps == 0, np.uint64(1), _INVERSE))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)])
        self.places = places
        self.free = np.ones(len(words), dtype=bool)

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the unmarked, unbroken runs of ``length`` words."""
        last = len(self.free) - length + 1
        if last <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        marked = np.concatenate([[0], np.cumsum(~self.free)])
        whole = (marked[length:] == marked[:last]) & (self.places[length - 1 :] - self.places[:last] == length - 1)
        at = np.flatnonzero(whole)
        return at, mix((self.sums[at + length] - self.sums[at]) * self.down[at])


def tiled_words(item: np.ndarray, text: np.ndarray, places: np.ndarray, least: int = LEAST_RUN) -> int:
    """Words of ``item`` that greedy tiling covers with runs of ``text``.

    ``places`` are the positions of the text's words; a gap in them ends a run.
    """
    a, b = _RunHashes(item, np.arange(len(item))), _RunHashes(text, places)
    covered, most = 0, min(len(item), len(text))
    while most >= least:
        low, high = least - 1, most
        while low < high:  # the longest common run; a shorter one is always inside it
            middle = (low + high + 1) // 2
            if np.isin(a.of(middle)[1], b.of(middle)[1]).any():
                low = middle
            else:
                high = middle - 1
        if low < least:
            break
        at_a, hash_a = a.of(low)
        at_b, hash_b = b.of(low)
        where: dict[int, list[int]] = {}
        for start, value in zip(at_b.tolist(), hash_b.tolist()):
            where.setdefault(value, []).append(start)
        for start, value in zip(at_a.tolist(), hash_a.tolist()):
            for other in where.get(value, ()):
                if a.free[start : start + low].all() and b.free[other : other + low].all():
                    a.free[start : start + low] = False
                    b.free[other : other + low] = False
                    covered += low
                    break
        most = low
    return covered


def _matcher(items: list[tuple[int | None, str]], least: int, coverage: float):
    """Arrow function: documents -> (id, item, coverage, words) of the leaks of one block of test items."""
    words = split_words(pa.array([text for _, text in items], pa.string()))
    at, grams = words.grams(least)
    order = np.argsort(grams, kind="stable")
    seeds, owner, place = grams[order], words.row[at][order], (at - words.first[words.row[at]])[order]
    lengths = np.diff(words.first)
    texts = [words.hash[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    ids = [item for item, _ in items]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            found: list[tuple] = []
            doc = split_words(batch.column("text"))
            here, values = doc.grams(least)
            low, high = np.searchsorted(seeds, values), np.searchsorted(seeds, values, side="right")
            hit = np.flatnonzero(high > low)
            n = (high - low)[hit]
            seed = np.repeat(low[hit] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            start = np.repeat(here[hit], n)
            pair = doc.row[start] * np.int64(len(items)) + owner[seed]
            by_pair = np.argsort(pair, kind="stable")
            cuts = np.flatnonzero(np.diff(pair[by_pair], prepend=-1, append=-1)) if len(pair) else []
            for begin, end in zip(cuts[:-1], cuts[1:]):
                own = by_pair[begin:end]
                row, item = divmod(int(pair[own[0]]), len(items))
                steps = np.arange(least)
                if len(np.unique(place[seed[own]][:, None] + steps)) < coverage * lengths[item]:
                    continue  # the seeds alone already leave too much of the item uncovered
                places = np.unique(start[own][:, None] + steps)
                covered = tiled_words(texts[item], doc.hash[places], places, least)
                if covered >= coverage * lengths[item]:
                    found.append((row, ids[item], covered / lengths[item], int(lengths[item])))
            rows, item_ids, parts, sizes = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows, pa.int64())),
                    pa.array(item_ids, pa.int64()),
                    pa.array(parts, pa.float64()),
                    pa.array(sizes, pa.int32()),
                ],
                ["id", "item_id", "coverage", "item_words"],
            )

    return match


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_run: int = LEAST_RUN,
    coverage: float = COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document and test item that it leaks: the id, ``item_id``, ``coverage``, ``item_words``.

    ``coverage`` is the part of the item's words that lies in tiles of at least
    ``least_run`` words. The test items are sent to the tasks in blocks of about
    ``block_bytes``, each block against all documents, so memory does not grow
    with the benchmark. Null and empty texts match nothing, nor do items of
    fewer than ``least_run`` words. Repeated rows give repeated results; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    tests = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text")).filter("text is not null")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = []
    for block in range(blocks):
        own = tests.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        items = [(r.item_id, r.text) for r in own.collect()]  # one block at a time
        match = _matcher(items, least_run, coverage)
        found.append(texts.mapInArrow(match, "id long, item_id long, coverage double, item_words int"))
    return reduce(DataFrame.union, found).withColumnRenamed("id", id_col)


def drop_leaking_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without those that leak a test item; all columns stay as they are."""
    leaks = materialize(leaked_items(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("_leaks")).distinct())
    return docs.join(leaks, docs[id_col] == leaks["_leaks"], "left_anti")
