"""Similarity join of documents on their word n-grams, by MinHash bands and an exact check.

1. Each document becomes its set of word n-grams, a fingerprint of that set and
   a few band hashes. Documents with the same set are one *class of copies* and go on as one.
2. Classes that share a band hash are linked to the first class of that band;
   connected classes form a candidate family. Nothing is paired up yet.
3. A bitmap of bounded size drops nearly all texts outside these families before any text is shuffled.
4. The n-gram sets of each family are compared exactly, as a product of
   membership matrices. A large family is cut into blocks, and every pair of
   blocks is one piece of work, so no task holds a whole family and no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components
from shoplens.llm.words import mix, small_batches, split_words
from shoplens.session import materialize

WORDS_PER_GRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
BLOCK_SETS = 2048
BLOCK_GRAMS = 4_000_000
FILTER_BITS = 1 << 26
_FAMILIES_PER_TASK = 1000
_BATCH_BYTES = 1 << 20


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, stray: float = 0.3) -> tuple[int, int]:
    """Fewest hashes, as (bands, rows per band), that meet both targets.

    A pair at ``similarity`` shares a band with probability ``recall`` or more;
    a pair at half that similarity does so with probability ``stray`` or less.
    """
    best = None
    for rows in range(1, 33):
        miss = 1 - similarity**rows
        bands = max(1, int(np.ceil(np.log(1 - recall) / np.log(miss)))) if miss < 1 else 1 << 20
        if 1 - (1 - (similarity / 2) ** rows) ** bands <= stray and (best is None or bands * rows < best[0] * best[1]):
            best = (bands, rows)
    if best is None:
        raise ValueError(f"no banding reaches recall {recall} at similarity {similarity}")
    return best


def gram_sets(texts: pa.Array, words_per_gram: int = WORDS_PER_GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different n-gram hashes of each text, end to end, and the offsets of the texts.

    A text with fewer words than one n-gram has a single one made of all its words; without words it has none.
    """
    words = split_words(texts)
    at, grams = words.grams(words_per_gram)
    n_words = np.diff(words.first)
    rows = words.row[at]
    short = np.flatnonzero((n_words > 0) & (n_words < words_per_gram))
    if len(short):
        whole = [int(np.bitwise_xor.reduce(mix(words.hash[words.first[r] : words.first[r + 1]] + np.arange(n_words[r], dtype=np.uint64)))) for r in short]
        rows, grams = np.concatenate([rows, short]), np.concatenate([grams, np.array(whole, np.uint64)])
        order = np.argsort(rows, kind="stable")
        rows, grams = rows[order], grams[order]
    first = np.searchsorted(rows, np.arange(len(texts) + 1))
    for begin, end in zip(first[:-1], first[1:]):
        grams[begin:end].sort()
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def _sketcher(bands: int, rows_per_band: int, words_per_gram: int):
    """Arrow function: id, text -> id, number of n-grams, set fingerprint, band hashes."""
    factors = mix(np.arange(1, 2 * bands * rows_per_band + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    odd, shift = factors[::2] | np.uint64(1), factors[1::2]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            grams, first = gram_sets(batch.column("text"), words_per_gram)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            out = np.zeros((len(sizes), bands), dtype=np.uint64)
            prints = np.zeros((2, len(sizes)), dtype=np.uint64)
            if len(full):
                starts = first[full]
                for band in range(bands):
                    value = np.full(len(full), band, dtype=np.uint64)
                    for j in range(band * rows_per_band, (band + 1) * rows_per_band):
                        value = mix(value * odd[0] + np.minimum.reduceat(grams * odd[j] + shift[j], starts))
                    out[full, band] = value
                prints[0, full] = np.add.reduceat(mix(grams), starts)
                prints[1, full] = np.bitwise_xor.reduceat(mix(grams + shift[0]), starts)
            offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes.astype(np.int32)),
                    pa.array(prints[0].view(np.int64)),
                    pa.array(prints[1].view(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(out.ravel().view(np.int64))),
                ],
                ["id", "n_grams", "print_a", "print_b", "bands"],
            )

    return sketch


def _marks(ids: DataFrame, n_ids: int, most_bits: int) -> np.ndarray:
    """Bitmap with the bit of every ``id`` set: about 16 bits an id, and never more than ``most_bits``."""
    bits = min(most_bits, 1 << max(16, (16 * n_ids).bit_length()))
    place = F.pmod(F.xxhash64("id"), F.lit(bits))
    marked = ids.select((place / 8).cast("int").alias("at"), (place % 8).cast("int").alias("bit"))
    found = marked.groupBy("at").agg(F.bit_or(F.expr("shiftleft(1, bit)")).cast("short").alias("byte")).toPandas()
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    bitmap[found["at"].to_numpy(np.int64)] = found["byte"].to_numpy(np.uint8)
    return bitmap


def _marked_texts(texts: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """Rows whose id has its bit set: all those marked, and few others while the bitmap is not full."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            yield batch.filter(pa.array((bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1)).select(["id", "text"])

    place = F.pmod(F.xxhash64("id"), F.lit(8 * len(bitmap)))
    return texts.withColumn("place", place).mapInArrow(keep, "id long, text string")


def _set_maker(words_per_gram: int):
    """Arrow function: adds the n-gram set to rows of (rep, copies, family, blocks, text) and drops the text."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            grams, first = gram_sets(batch.column("text"), words_per_gram)
            sets = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(grams.view(np.int64)))
            kept = ["rep", "copies", "family", "blocks"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), sets], [*kept, "grams"])

    return make


def _shared_counts(member: np.ndarray, grams: np.ndarray, n: int) -> np.ndarray:
    """How many n-grams each two of ``n`` sets share."""
    order = np.argsort(grams, kind="stable")
    member, grams = member[order], grams[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = grams[1:] != grams[:-1]
    column = np.cumsum(new) - 1
    often = np.bincount(column) > 1
    column, member = (np.cumsum(often) - 1)[column[often[column]]], member[often[column]]
    shared = np.zeros((n, n), dtype=np.float32)
    width = max(64, (4 << 20) // max(n, 1))
    for begin in range(0, int(often.sum()), width):
        low, high = np.searchsorted(column, [begin, begin + width])
        part = np.zeros((n, width), dtype=np.float32)
        part[member[low:high], column[low:high] - begin] = 1
        shared += part @ part.T
    return shared


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest member that each member reaches through links."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots, len(linked)).min(axis=1, initial=len(linked)))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def _comparer(similarity: float):
    """Grouped Arrow function: links and roots of the sets of some families, or of two blocks of one."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("family", "ascending"), ("rep", "ascending")])
        family, rep, copies, block = (np.asarray(table.column(c)) for c in ("family", "rep", "copies", "block"))
        sets = table.column("grams").combine_chunks()
        grams, first = np.asarray(sets.flatten()).view(np.uint64), np.asarray(sets.offsets)
        first = first - first[0]
        pair = table.column("pair")[0].as_py()
        links, root = np.zeros(len(rep), np.int64), rep.copy()
        cuts = np.flatnonzero(np.diff(family, prepend=family[0] - 1, append=family[-1] + 1))
        for begin, end in zip(cuts[:-1], cuts[1:]):
            sizes = np.diff(first[begin : end + 1])
            shared = _shared_counts(np.repeat(np.arange(end - begin), sizes), grams[first[begin] : first[end]], end - begin)
            total = sizes[:, None] + sizes[None, :]
            linked = shared >= similarity * (total - shared) - 1e-6
            np.fill_diagonal(linked, False)
            root[begin:end] = rep[begin:end][_roots(linked)]
            own = block[begin:end]
            if pair >= 0 and (own != own[0]).any():  # links within a block are counted where it meets itself
                linked &= own[:, None] != own[None, :]
            links[begin:end] = linked @ copies[begin:end]
        return pa.table({"rep": rep, "links": links, "root": root, "split": np.full(len(rep), pair >= 0)})

    return compare


def _candidate_families(classes: DataFrame) -> DataFrame:
    """``rep`` and ``family`` of the classes that share a band hash with another one."""
    banded = classes.select("rep", F.posexplode("bands").alias("band", "hash"))
    shared = banded.groupBy("band", "hash").agg(F.min("rep").alias("least"), F.max("rep").alias("most"))
    shared = materialize(shared.filter("least < most").select("band", "hash", "least"))
    links = banded.join(shared, ["band", "hash"]).select("rep", "least")
    return connected_components(links, "rep", "least").toDF("rep", "family")


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    words_per_gram: int = WORDS_PER_GRAM,
    block_sets: int = BLOCK_SETS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """One row per document: the id, ``class_id``, ``n_links``.

    Two documents are linked if their n-gram sets have a Jaccard similarity of
    ``similarity`` or more; ``n_links`` counts a document's partners, copies
    included. ``class_id`` is the smallest id that can be reached over links.
    Documents without words (null and empty texts too) have no links. Rows
    repeated under one id count as copies; rows without an id are left out, for nothing could name them. An
    empty table gives an empty result, and other columns are ignored.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    sketches = materialize(
        texts.mapInArrow(
            _sketcher(bands, rows, words_per_gram),
            "id long, n_grams int, print_a long, print_b long, bands array<long>",
        )
    )
    key = ["print_a", "print_b", "n_grams"]
    classes = materialize(
        sketches.filter("n_grams > 0").groupBy(*key).agg(
            F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands")
        )
    )
    families = _candidate_families(classes)
    members = materialize(families.join(classes.select("rep", "copies", "n_grams"), "rep"))
    weight = F.greatest(F.count(F.lit(1)) / block_sets, F.sum("n_grams") / BLOCK_GRAMS)
    sizes = materialize(members.groupBy("family").agg(F.ceil(weight).cast("int").alias("blocks")))
    todo = materialize(members.join(sizes, "family").select("rep", "copies", "family", "blocks"))
    n_todo = todo.count()
    tasks = max(1, n_todo // _FAMILIES_PER_TASK)
    # written first, so that no task keeps two Python workers, one for this step and one for the n-gram sets
    texts = materialize(_marked_texts(texts, _marks(todo.select(F.col("rep").alias("id")), n_todo, filter_bits)))
    texts = texts.join(todo, texts["id"] == todo["rep"])
    if _repeats(sketches):
        texts = texts.dropDuplicates(["rep"])
    sets = texts.select("rep", "copies", "family", "blocks", "text").mapInArrow(
        _set_maker(words_per_gram), "rep long, copies long, family long, blocks int, grams array<long>"
    )
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    sets = sets.withColumn("block", block).withColumn(
        "pair",
        F.explode(
            F.expr(
                "if(blocks = 1, array(-1L), transform(sequence(0, blocks - 1),"
                " other -> least(block, other) * 1L * blocks + greatest(block, other)))"
            )
        ),
    )
    bucket = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks))).otherwise(F.col("family"))
    found = materialize(
        sets.withColumn("bucket", bucket).groupBy("bucket", "pair").applyInArrow(
            _comparer(similarity), "rep long, links long, root long, split boolean"
        )
    )
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    across = connected_components(found.filter("split").select("rep", "root"), "rep", "root")
    roots = found.filter("not split").select("rep", "root").union(across)
    linked = materialize(links.join(roots, "rep", "left"))
    named = classes.join(linked, "rep", "left").select(
        *key, F.coalesce("root", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    named = materialize(named)
    return sketches.join(named, key, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
    )


def _repeats(sketches: DataFrame) -> bool:
    """Whether any id stands on several rows."""
    return not sketches.groupBy("id").count().filter("count > 1").isEmpty()


def drop_similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of linked ones, that with the smallest id; all columns stay."""
    found = similar_documents(docs, id_col, text_col)
    dropped = materialize(found.filter(F.col(id_col) != F.col("class_id")).select(F.col(id_col).alias("_dropped")))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
