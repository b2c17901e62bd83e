"""Stretches of a text that repeat themselves over and over, and the text with each such stretch collapsed.

A run is a stretch of words in which every word equals the one a fixed number of words
before it, as far as that holds. Suffixes of a text are put in order and united into
classes by decreasing length of what neighbours have in common. A class holds the
positions of its suffixes in order. When two classes become one, positions that become
neighbours and stand no further apart than what their suffixes have in common lie in
a run, whose period is their distance.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import small_batches, split_words

LEAST_WORDS = 24
LEAST_TIMES = 3
_BATCH_BYTES = 1 << 20
# White space that separates words: space and the ASCII characters from tab to carriage return.
_NO_SPACE = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

Run = tuple[int, int, int]


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and how many words each suffix shares with the one before it.

    Suffixes are ranked by twice as many words each time. All ranks are kept for the second result, 8
    bytes per word and doubling.
    """
    n = len(words)
    at = np.arange(n)
    ranks = [np.unique(words, return_inverse=True)[1]]
    step = 1
    while ranks[-1].max() < n - 1:
        last = ranks[-1]
        after = np.where(at + step < n, last[np.minimum(at + step, n - 1)] + 1, 0)
        ranks.append(np.unique(last * (n + 1) + after, return_inverse=True)[1])
        step *= 2
    order = np.empty(n, np.int64)
    order[ranks[-1]] = at
    shared = np.zeros(n, np.int64)
    before, own = order[:-1], order[1:]
    for rank in reversed(ranks[:-1]):
        length = shared[1:]
        inside = np.maximum(before, own) + length < n
        same = inside & (rank[np.minimum(before + length, n - 1)] == rank[np.minimum(own + length, n - 1)])
        shared[1:] += np.where(same, step // 2, 0)
        step //= 2
    return order, shared


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[Run]:
    """All runs (start, length, period) of at least ``least_words`` words and ``least_times`` periods in a text.

    ``words`` are names of its words. Each run has its smallest period and ends where a neighbouring word breaks it.
    """
    order, shared = suffix_order(words)
    # Suffixes one period apart share all of a run but one period.
    least_shared = -(-least_words * (least_times - 1) // least_times)
    links = np.flatnonzero(shared >= least_shared)
    links = links[np.argsort(-shared[links], kind="stable")]
    members: dict[int, list[int]] = {}
    parent: dict[int, int] = {}
    known = words.tolist()
    runs: list[Run] = []

    def root(i: int) -> int:
        while (above := parent.setdefault(i, i)) != i:
            parent[i] = i = parent[above]
        return i

    def seed(i: int, j: int, common: int) -> None:
        period = j - i
        if period * (least_times - 1) > common or common + period < least_words:
            return
        if not i or known[i - 1] != known[j - 1]:  # otherwise the run begins further left
            runs.append((i, common + period, period))

    for left, right, common in zip(order[links - 1].tolist(), order[links].tolist(), shared[links].tolist()):
        a, b = root(left), root(right)
        large, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        places = []
        for position in small:
            place = bisect_left(large, position, places[-1] if places else 0)
            large.insert(place, position)
            places.append(place)
        for k, place in enumerate(places):
            if place and (not k or places[k - 1] != place - 1):
                seed(large[place - 1], large[place], common)
            if place + 1 < len(large) and (k + 1 == len(places) or places[k + 1] != place + 1):
                seed(large[place], large[place + 1], common)
        members[a] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def runs_by_text(texts: pa.Array, least_words: int, least_times: int) -> list[list[Run]]:
    """The runs of each text; starts count from its first word."""
    words = split_words(texts, lower=False, letters=_NO_SPACE)
    out: list[list[Run]] = [[] for _ in range(len(texts))]
    # A text with a run has the same few words twice. Others need no suffix order.
    at, grams = words.grams(-(-least_words * (least_times - 1) // least_times))
    if not len(at):
        return out
    by_text = np.lexsort((grams, words.row[at]))
    rows, grams = words.row[at][by_text], grams[by_text]
    for row in np.unique(rows[1:][(rows[1:] == rows[:-1]) & (grams[1:] == grams[:-1])]).tolist():
        out[row] = find_runs(words.hash[words.first[row] : words.first[row + 1]], least_words, least_times)
    return out


def collapse(text: str, runs: list[Run]) -> str:
    """The words of a text joined by single spaces, without those that any run repeats after its first period."""
    words = text.encode().split()
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [word for word, repeats in zip(words, np.cumsum(edges).tolist()) if not repeats]
    return b" ".join(words).decode()


_RUN = "struct<start: long, length: long, period: long>"
_RUN_ARROW = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = LEAST_WORDS,
    least_times: int = LEAST_TIMES,
) -> DataFrame:
    """Runs of every text and the text without their repetitions.

    Columns: the id; ``runs``, structs of ``start`` (word number from 0), ``length`` in words and ``period``, by start and then period;
    ``strongest``, the run with most periods (then the first start, then the least period), null without runs; ``collapsed``, the text
    with single spaces between words and only the first period of each run. Words are separated by spaces, tabs and line breaks.

    A null or empty text has no runs and collapses to ''. Rows repeated under one id are handled one by one. Other
    columns are ignored; an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            texts = batch.column("text")
            runs = runs_by_text(texts, least_words, least_times)
            strongest = [max(own, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None) for own in runs]
            yield pa.record_batch(
                [
                    batch.column("id"),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs], pa.list_(_RUN_ARROW)),
                    pa.array([r and dict(zip(("start", "length", "period"), r)) for r in strongest], _RUN_ARROW),
                    pa.array([collapse(text or "", own) for text, own in zip(texts.to_pylist(), runs)], pa.string()),
                ],
                ["id", "runs", "strongest", "collapsed"],
            )

    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = read.mapInArrow(find, f"id {id_type}, runs array<{_RUN}>, strongest {_RUN}, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and checksums of the results of :func:`periodic_runs`, to compare them without moving texts.

    Columns: the id, ``n_runs``, the strongest run's ``start``, ``length``, ``period`` and ``exponent_milli`` (periods in thousandths, rounded
    down), ``runs_sha256`` over a line ``start,length,period`` for each run, and ``collapsed_sha256``.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        id_col,
        F.size("runs").cast("bigint").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
