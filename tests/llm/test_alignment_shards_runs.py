"""Tokenizer alignment, sharding and periodic runs against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from math import comb

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplens.llm.periodic_runs import collapse, periodic_runs, run_digests, runs_by_text
from shoplens.llm.sharding import communication_matrix, hypergeometric, shard_documents, shuffle_into_shards, write_shards
from shoplens.llm.token_alignment import TokenizerPair, align_tokenizers, link_index, linked_pairs

# Extra columns whose names the operators use inside.
SCHEMA = "doc_id long, text string, id long, block string, shard int, runs string, number string, source int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", 1, None, "y", 3) for i, t in rows], SCHEMA)


# ---------------------------------------------------------------- alignment


def tokenizer_files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def mixed_texts():
    draw = random.Random(5)
    words = ["the", "Haus", "naïve", "re-run,", "x1", "ﬁn", "日本語", "don't", "a\nb", "99.5%", "  ", "\t", "Ünder"]
    rows = [" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(40)]
    rows += [None, "", " ", "a▁b", "<|endoftext|> x </s>", " x  \n  y\n z ", "x \t ", "\n a  b  c　 d", "q" * 3000, rows[0]]
    return list(enumerate(rows))


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
    return list(zip([0, *ends], ends))


def brute_alignment(texts):
    pair = TokenizerPair(*tokenizer_files())
    links, rows = [], []
    for text in texts:
        a = pair.first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pair.second.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(s.bytes[i] for i in ids) != whole for s, ids in ((pair.a, a), (pair.b, b))):
            a = b = []
        at_a, at_b = spans([pair.a.bytes[i] for i in a]), spans([pair.b.bytes[i] for i in b])
        own = [(a[i], b[j]) for i, x in enumerate(at_a) for j, y in enumerate(at_b) if x[0] < y[1] and y[0] < x[1]]
        groups, start = [], 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            inside = [",".join(str(i) for i, x in zip(ids, at) if start < x[1] <= end) for ids, at in ((a, at_a), (b, at_b))]
            groups.append("|".join(inside))
            start = end
        links.append(own)
        rows.append([len(a), len(b), len(groups), len(own), ";".join(groups)])
    counts = Counter(pair for own in links for pair in set(own))
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    scores = [[sum(counts[x] == most[x[0]] for x in own), sum(counts[x] for x in own)] for own in links]
    return [[*row[:4], *score, row[4]] for row, score in zip(rows, scores)], counts, Counter(x for own in links for x in own)


def test_alignment_equals_brute_force(spark, mixed_texts):
    expected, documents, links = brute_alignment([t for _, t in mixed_texts])
    docs = frame(spark, mixed_texts)
    for entries in (1_000_000, 100):  # one block a task, and many
        found = align_tokenizers(docs.repartition(3), *tokenizer_files(), block_entries=entries)
        rows = {r.doc_id: list(r)[1:] for r in found.collect()}
        assert [rows[i] for i, _ in mixed_texts] == expected
    pairs = linked_pairs(link_index(docs, *tokenizer_files())[1]).collect()
    assert {(r.a_id, r.b_id): (r.documents, r.links) for r in pairs} == {k: (n, links[k]) for k, n in documents.items()}


def test_alignment_of_an_empty_table(spark, mixed_texts):
    assert align_tokenizers(frame(spark, mixed_texts).limit(0), *tokenizer_files()).count() == 0


# ---------------------------------------------------------------- shards


@pytest.mark.parametrize("good, bad, sample", [(5, 7, 6), (3, 100, 10), (50, 2, 30), (0, 5, 3), (4, 0, 2), (1, 1, 1)])
def test_draws_follow_their_law(spark, good, bad, sample):
    n = 20_000
    drawn = hypergeometric(*(F.lit(x).cast("bigint") for x in (good, bad, sample)), (F.col("id") + 0.5) / n)
    found = {r.k: r["count"] for r in spark.range(n).select(drawn.alias("k")).groupBy("k").count().collect()}
    chances = {
        k: comb(good, k) * comb(bad, sample - k) / comb(good + bad, sample)
        for k in range(max(0, sample - bad), min(good, sample) + 1)
    }
    assert set(found) <= set(chances)
    assert all(abs(found.get(k, 0) - n * chance) < 2 for k, chance in chances.items())


def test_communication_matrix_adds_up(spark):
    sizes = [100_000, 5, 0, 777, 30_000, 1]
    rows = communication_matrix(spark.createDataFrame(list(enumerate(sizes)), "source int, n long")).orderBy("source").collect()
    assert [sum(r.counts) for r in rows] == sizes
    shards = [sum(column) for column in zip(*(r.counts for r in rows))]
    assert sum(shards) == sum(sizes) and max(shards) - min(shards) <= 1
    assert all(abs(c - 12_500) < 600 for c in rows[0].counts)  # more than five standard deviations


def test_shards_hold_every_row_once(spark):
    rows = [(i % 500, None if i % 7 == 0 else f"é{i % 30}") for i in range(1003)]  # repeated ids, rows and texts
    placed = shard_documents(frame(spark, rows).repartition(5)).collect()
    assert Counter((r.doc_id, r.size) for r in placed) == Counter((i, len((t or "").encode()) + 1) for i, t in rows)
    slots = {shard: sorted(r.slot for r in placed if r.shard == shard) for shard in range(8)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert {len(own) for own in slots.values()} == {125, 126}
    assert shard_documents(frame(spark, rows).limit(0)).count() == 0


def test_shuffle_is_uniform(spark):
    """Rows of one source partition are as likely in any shard and slot as others."""
    rows = spark.range(0, 4000, numPartitions=4)
    sums = Counter()
    for seed in range(3):
        for r in shuffle_into_shards(rows, 4, seed).collect():
            sums[r.id // 1000, r.shard, r.slot // 250] += 1
    expected = 3 * 4000 / 64
    assert len(sums) == 64
    assert sum((n - expected) ** 2 / expected for n in sums.values()) < 120  # chi-square, 63 degrees: chance below 1e-5


def test_written_shards_hold_whole_documents(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    written = spark.read.parquet(write_shards(docs, 3)).collect()
    assert sorted((r.doc_id, r.text) for r in written) == [(i, f"text {i}") for i in range(50)]
    assert sorted(Counter(r.shard for r in written).values()) == [16, 17, 17]


# ---------------------------------------------------------------- runs


def brute_runs(words, least_words, least_times):
    runs = []
    for period in range(1, len(words) // least_times + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            own = words[start:end]
            smaller = any(own[p:] == own[:-p] for p in range(1, period))
            if len(own) >= max(least_words, least_times * period) and not smaller:
                runs.append((start, len(own), period))
            start = max(start + 1, end - period)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    draw = random.Random(2)
    for _ in range(400):
        words = []
        while len(words) < draw.randint(0, 60):
            words += [draw.choice("abc") for _ in range(draw.randint(1, 6))] * draw.randint(1, 6)
        least = draw.choice([(4, 2), (6, 3), (2, 2), (24, 3)])
        found = runs_by_text(pa.array(["a b", "  ".join(words), None, " ".join(words) + "\n"]), *least)
        assert found == [[], brute_runs(words, *least), [], found[1]]


def test_periodic_runs(spark):
    line = [f"w{i}" for i in range(9)]
    rows = [
        (1, "start " + " ".join(line * 4) + "\tend"),
        (2, "x " * 30_000),
        (3, None),
        (4, ""),
        (5, " ".join(f"u{i}" for i in range(500))),
        (1, "ha ha " * 23),
    ]
    found = sorted(periodic_runs(frame(spark, rows)).collect(), key=lambda r: (r.doc_id, -len(r.runs)))
    assert [[tuple(run) for run in r.runs] for r in found] == [[(1, 36, 9)], [], [(0, 30_000, 1)], [], [], []]
    assert [r.collapsed for r in found[:4]] == ["start " + " ".join(line) + " end", ("ha ha " * 23).strip(), "x", ""]
    assert collapse("a b a b a b c", [(0, 6, 2)]) == "a b c"
    digests = {r.doc_id: r for r in run_digests(periodic_runs(frame(spark, rows[:3]))).collect()}
    assert (digests[1].start, digests[1].length, digests[1].period, digests[1].exponent_milli) == (1, 36, 9, 4000)
    assert digests[3].start is None and digests[3].runs_sha256 == digests[3].collapsed_sha256
    assert periodic_runs(frame(spark, rows).limit(0)).count() == 0
