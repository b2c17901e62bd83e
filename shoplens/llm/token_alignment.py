"""Which tokens of one tokenizer meet which tokens of another, over a whole collection.

Both tokenizers cut the same bytes. An occurrence of a token of the first and one
of the second are linked where their byte ranges overlap; where tokens of both end
at the same byte, a group ends. The links of a block of documents become an inverted
index: for each pair of token ids a compressed bitmap of the documents that hold it
linked, and further bitmaps, one per binary digit, for how often. Counts over the
collection are sums over these small postings, and the postings carry the counts
back to their documents, so no row per link is ever shuffled.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.words import column_bytes, small_batches, span_hashes
from shoplens.session import materialize

BLOCK_DOCUMENTS = 1 << 16
CACHED_BYTES = 8 << 20
BLOCK_ENTRIES = 2_000_000
_BATCH_BYTES = 1 << 20
_PLACE_BITS = 16
_ENCODED_BYTES = 1 << 15

# One word of a bitmap: 16 documents from 16 * word on. Plane 0 holds the documents that have the
# pair; plane k + 1 holds digit k of how often they have it beyond the first time.
_WORD = np.dtype([("plane", "<u2"), ("word", "<u2"), ("bits", "<u2")])


def _byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Vocabulary:
    """Bytes and printed ids of a tokenizer's tokens."""

    def __init__(self, token_bytes: list[bytes], ends: str) -> None:
        self.bytes = token_bytes
        self.lengths = np.array([len(t) for t in token_bytes], np.int64)
        self.printed = np.array([[f"{i}{end}" for i in range(len(token_bytes))] for end in ends], object)


class TokenizerPair:
    """A byte-level tokenizer file and a sentence-piece model, read once per Python process."""

    def __init__(self, byte_level_file: str, piece_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_level_file)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=piece_file)
        alphabet = _byte_level_alphabet()
        names = [self.first.id_to_token(i) for i in range(self.first.get_vocab_size())]
        self.a = _Vocabulary([bytes(alphabet.get(c, 0) for c in name) for name in names], ",|")
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.b = _Vocabulary(
            [
                bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                for p in pieces
            ],
            ",;\n",
        )
        # Where no piece goes on after a space that follows a letter, a text can be tokenised word by word.
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers for a space and the text, or None where either does not give back the same bytes."""
        first = self.first.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        second = self.second.encode(text, num_threads=1)
        whole = b" " + text.encode()
        for side, ids in ((self.a, first), (self.b, second)):
            if b"".join(map(side.bytes.__getitem__, ids)) != whole:
                return None
        return np.array(first, np.int64), np.array(second, np.int64)


def chunk_starts(data: np.ndarray, rows: np.ndarray, by_word: bool = True) -> np.ndarray:
    """Where the chunks of texts begin, given the bytes of all texts and where each begins.

    A chunk is a word and the white space before it. It begins at a space after a character that is no white space, where
    neither kind of tokenizer has a token across the cut. After longer characters that might be white space there is no cut.
    """
    if not by_word:
        return rows[:-1][np.diff(rows) > 0]
    blank = (data == 0x20) | ((data >= 9) & (data <= 13)) | ((data >= 0x1C) & (data <= 0x1F))
    long_blank = np.zeros(len(data), bool)
    long_blank[1:] = (data[1:] >= 0x80) & np.isin(data[:-1], (0x80, 0x81, 0x9A, 0xC2))
    start = np.zeros(len(data) + 1, bool)
    start[1:-1] = (data[1:] == 0x20) & ~(blank | long_blank)[:-1]
    start[np.maximum(rows[1:] - 1, 0)] = False  # a space that ends a text stays with the word before it
    start[rows] = True
    start[len(data)] = False
    return np.flatnonzero(start)


@lru_cache(maxsize=2)
def tokenizer_pair(byte_level_file: str, piece_file: str) -> TokenizerPair:
    return TokenizerPair(byte_level_file, piece_file)


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


class Alignment:
    """Links and groups of one text, found with array operations over all its bytes, and counted per chunk of it.

    ``link_a`` and ``link_b`` are the ids of each link in text order. ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links`` count per chunk.
    """

    def __init__(self, pair: TokenizerPair, a: np.ndarray, b: np.ndarray, chunk_bytes: np.ndarray) -> None:
        self.pair, self.a, self.b = pair, a, b
        ends_a, ends_b = np.cumsum(pair.a.lengths[a]), np.cumsum(pair.b.lengths[b])
        ends = np.cumsum(chunk_bytes)
        at = np.zeros(ends[-1] + 1, np.uint8)
        at[ends_a] = 1
        at[ends_b] |= 2
        cuts = np.flatnonzero(at)  # two tokens overlap in exactly one stretch between neighbouring cuts
        end_a, end_b = (at[cuts] & 1).astype(np.int64), (at[cuts] >> 1).astype(np.int64)
        self.link_a, self.link_b = a[np.cumsum(end_a) - end_a], b[np.cumsum(end_b) - end_b]
        self.last_a, self.last_b = at[ends_a] == 3, at[ends_b] == 3
        at[ends] |= 4
        self.ends_chunk = at[ends_b] == 7
        found = (ends_a, ends_b, ends_a[self.last_a], cuts)
        self.n_a, self.n_b, self.n_groups, self.n_links = (
            np.diff(np.searchsorted(x, ends, side="right"), prepend=0) for x in found
        )

    def groups(self) -> list[str]:
        """Per chunk its groups in order, as ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = (np.cumsum(last) - last for last in (self.last_a, self.last_b))
        before_a, before_b = _sums(np.bincount(group_a)), _sums(np.bincount(group_b))
        parts = np.empty(len(self.a) + len(self.b), object)
        parts[np.arange(len(self.a)) + before_b[group_a]] = self.pair.a.printed[self.last_a.astype(int), self.a]
        after_b = self.last_b.astype(int) + self.ends_chunk
        parts[np.arange(len(self.b)) + before_a[group_b + 1]] = self.pair.b.printed[after_b, self.b]
        return "".join(parts.tolist()).split("\n")[:-1]


class TextAligner:
    """Aligns texts chunk by chunk, working out each different chunk only once while it is remembered."""

    COUNTS = ("n_a", "n_b", "n_groups", "n_links")

    def __init__(self, pair: TokenizerPair) -> None:
        self.pair = pair
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.size = 0
        self.counts = np.zeros((len(self.COUNTS), 0), np.int64)
        self.links = np.zeros(0, np.int64)
        self.groups: list[str] = []

    def _learn(self, chunks: list[bytes]) -> None:
        """Align new chunks, joined to one text. Those that a tokenizer changes are narrowed down and get no tokens."""
        ids = self.pair.encode(b"".join(chunks)[1:].decode())
        if ids is None and len(chunks) > 1:
            self._learn(chunks[: len(chunks) // 2])
            self._learn(chunks[len(chunks) // 2 :])
        elif ids is None:
            self.found.append((np.zeros((len(self.COUNTS), 1), np.int64), np.zeros(0, np.int64)))
            self.groups.append("")
        else:
            found = Alignment(self.pair, *ids, np.fromiter(map(len, chunks), np.int64, len(chunks)))
            counts = np.array([getattr(found, name) for name in self.COUNTS])
            self.found.append((counts, found.link_a * len(self.pair.b.bytes) + found.link_b))
            self.groups.extend(found.groups())

    def _learn_all(self, names: list[int], chunks: list[bytes]) -> None:
        # White space at the end of a text would run into the next chunk.
        alone = [not c.rstrip() or c[-1] <= 0x20 or c.decode()[-1].isspace() for c in chunks]
        order = sorted(range(len(chunks)), key=alone.__getitem__)
        self.slots.update(zip([names[i] for i in order], range(len(self.slots), len(self.slots) + len(order))))
        self.found: list[tuple[np.ndarray, np.ndarray]] = []
        own: list[bytes] = []
        size = 0
        for i in order:
            if own and (alone[i] or size > _ENCODED_BYTES):
                self._learn(own)
                own, size = [], 0
            own.append(chunks[i])
            size += len(chunks[i])
            self.size += len(chunks[i])
        if own:
            self._learn(own)
            self.counts = np.hstack([self.counts, *(x for x, _ in self.found)])
            self.links = np.concatenate([self.links, *(x for _, x in self.found)])

    def align(self, texts: pa.Array) -> dict[str, object]:
        """Counts and ``groups`` per text, and of each link the pair of ids as one number and the index of its text."""
        if self.size > CACHED_BYTES:
            self._forget()
        empty = pc.equal(pc.fill_null(pc.binary_length(texts), 0), 0)
        spaced = pc.if_else(empty, "", pc.binary_join_element_wise(pa.scalar(""), pc.fill_null(texts, ""), " "))
        data, rows = column_bytes(spaced)
        starts = chunk_starts(data, rows, self.pair.by_word)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        names, at, chunk = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        named = names.tolist()
        new = [i for i, name in enumerate(named) if name not in self.slots]
        whole = data.tobytes()
        first, last = starts[at].tolist(), ends[at].tolist()
        self._learn_all([named[i] for i in new], [whole[first[i] : last[i]] for i in new])
        slots = np.fromiter(map(self.slots.__getitem__, named), np.int64, len(named))[chunk]
        bounds = np.searchsorted(starts, rows)
        changed = np.diff(_sums(self.counts[0][slots] == 0)[bounds]) > 0
        slots, sizes = slots[np.repeat(~changed, np.diff(bounds))], np.where(changed, 0, np.diff(bounds))
        bounds = _sums(sizes)
        out = {name: np.diff(_sums(own[slots])[bounds]) for name, own in zip(self.COUNTS, self.counts)}
        lengths = self.counts[-1][slots]
        before = _sums(self.counts[-1])[slots] - _sums(lengths)[:-1]
        groups = list(map(self.groups.__getitem__, slots.tolist()))
        return out | {
            "pairs": self.links[np.repeat(before, lengths) + np.arange(lengths.sum())],
            "texts": np.repeat(np.arange(len(texts)), out["n_links"]),
            "groups": [";".join(groups[start:end]) for start, end in zip(bounds, bounds[1:])],
        }


class _Block:
    """Postings of up to 65,536 documents, collected batch by batch."""

    def __init__(self, number: int, second_size: int) -> None:
        self.number, self.second_size = number, second_size
        self.documents = self.entries = 0
        self.keys: list[np.ndarray] = []
        self.times: list[np.ndarray] = []

    def add(self, pairs: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        """Take in the links of ``n`` documents; returns the place of each."""
        keys, times = np.unique((pairs << _PLACE_BITS) | (texts + self.documents), return_counts=True)
        self.keys.append(keys)
        self.times.append(times)
        self.entries += len(keys)
        places = np.arange(n) + self.documents
        self.documents += n
        return places

    def postings(self) -> dict[str, pa.Array]:
        """One row per pair: ids, number of documents and of links, and the words of its bitmaps."""
        keys, times = np.concatenate(self.keys), np.concatenate(self.times)
        order = np.argsort(keys, kind="stable")
        keys, more = keys[order], times[order] - 1
        pairs, first, documents = np.unique(keys >> _PLACE_BITS, return_index=True, return_counts=True)
        links = documents + np.add.reduceat(more, first)
        words, owners = [], []
        for plane in range(1 + int(more.max()).bit_length()):
            own = keys if plane == 0 else keys[(more >> (plane - 1)) & 1 == 1]
            groups, start = np.unique(own >> 4, return_index=True)
            word = np.zeros(len(groups), _WORD)
            word["plane"] = plane
            word["word"] = groups & ((1 << (_PLACE_BITS - 4)) - 1)
            word["bits"] = np.bitwise_or.reduceat(np.left_shift(1, own & 15), start)
            words.append(word)
            owners.append(groups >> (_PLACE_BITS - 4))
        owner = np.concatenate(owners)
        by_pair = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[by_pair], pairs, side="right")
        offsets = np.concatenate([[0], ends * _WORD.itemsize]).astype(np.int32)
        data = np.concatenate(words)[by_pair].tobytes()
        return {
            "a_id": pa.array(pairs // self.second_size, pa.int32()),
            "b_id": pa.array(pairs % self.second_size, pa.int32()),
            "documents": pa.array(documents, pa.int64()),
            "links": pa.array(links, pa.int64()),
            "bitmaps": pa.Array.from_buffers(pa.binary(), len(pairs), [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
        }


# Columns of the written index: rows of documents fill the first group, rows of postings the block and the second.
_DOCUMENT = {
    "block": "long", "place": "int", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string"
}
_POSTING = {"a_id": "int", "b_id": "int", "documents": "long", "links": "long", "bitmaps": "binary"}
_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def _scored(block: tuple, postings: pa.Table) -> pa.Table:
    """Per document of one block: links whose pair is its first id's most frequent, and the sum of counts over links."""
    sizes = np.asarray(pc.binary_length(postings["bitmaps"])) // _WORD.itemsize
    words = np.frombuffer(b"".join(postings["bitmaps"].to_pylist()), _WORD)
    count = np.repeat(np.asarray(postings["documents"], dtype=np.float64), sizes)
    best = np.repeat(np.asarray(postings["best"], dtype=np.float64), sizes)
    times = np.where(words["plane"] == 0, 1.0, np.exp2(words["plane"] - 1.0))
    n_best, count_sum = np.zeros(1 << _PLACE_BITS), np.zeros(1 << _PLACE_BITS)
    for bit in range(16):
        own = np.flatnonzero(words["bits"] >> bit & 1)
        places = words["word"][own].astype(np.int64) * 16 + bit
        n_best += np.bincount(places, times[own] * best[own], len(n_best))
        count_sum += np.bincount(places, times[own] * count[own], len(count_sum))
    places = np.flatnonzero(count_sum)
    columns = [np.full(len(places), block[0].as_py()), places, n_best[places], count_sum[places]]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    names = ["block", "place", "n_best", "count_sum"]
    return pa.table([pa.array(c.astype(np.int64), t) for c, t in zip(columns, types)], names)


def link_index(
    docs: DataFrame,
    byte_level_file: str,
    piece_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_groups: bool = True,
    block_entries: int = BLOCK_ENTRIES,
) -> tuple[DataFrame, DataFrame]:
    """Tokenise every text with both tokenizers and write the index of their links.

    Returns two tables over the written files. The first has one row per document: the id,
    ``block`` and ``place`` (where the index keeps it), ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and
    ``groups``, the ids of each group as ``a1,a2|b1;a3|b2,b3``. With ``whole_groups`` false, ``groups`` is their
    SHA-256 instead, for comparisons; whole groups take several times the room of the texts. The second has
    one row per block and pair of ids: ``documents`` and ``links`` of the block that hold it, and their ``bitmaps``.
    """
    columns = _DOCUMENT | _POSTING
    id_type = docs.schema[id_col].dataType.simpleString()

    def rows(n: int, found: dict[str, pa.Array]) -> pa.RecordBatch:
        arrays = [found[c].cast(_ARROW[t]) if c in found else pa.nulls(n, _ARROW[t]) for c, t in columns.items()]
        return pa.record_batch([found["id"], *arrays], ["id", *columns])

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level_file, piece_file)
        aligner = TextAligner(pair)
        number = TaskContext.get().partitionId() << 32
        block = _Block(number, len(pair.b.bytes))
        id_arrow = None

        def index_rows() -> Iterator[pa.RecordBatch]:
            if block.entries:
                found = block.postings()
                n = len(found["a_id"])
                yield rows(n, found | {"id": pa.nulls(n, id_arrow), "block": pa.array(np.full(n, block.number))})

        for batch in small_batches(batches, "text", _BATCH_BYTES):
            id_arrow = batch.column("id").type
            if block.entries >= block_entries or block.documents + batch.num_rows > BLOCK_DOCUMENTS:
                yield from index_rows()
                block = _Block(block.number + 1, len(pair.b.bytes))
            found = aligner.align(batch.column("text"))
            groups = found["groups"]
            if not whole_groups:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            own = {name: pa.array(found[name]) for name in aligner.COUNTS}
            own |= {"id": batch.column("id"), "groups": pa.array(groups, pa.string())}
            own["place"] = pa.array(block.add(found["pairs"], found["texts"], batch.num_rows))
            yield rows(batch.num_rows, own | {"block": pa.array(np.full(batch.num_rows, block.number))})
        yield from index_rows()

    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = ", ".join([f"id {id_type}", *(f"{c} {t}" for c, t in columns.items())])
    written = materialize(read.mapInArrow(tokenise, schema))
    documents = written.filter(F.col("place").isNotNull()).select(F.col("id").alias(id_col), *_DOCUMENT)
    return documents, written.filter(F.col("a_id").isNotNull()).select("block", *_POSTING)


def linked_pairs(postings: DataFrame) -> DataFrame:
    """One row per pair of linked ids: ``documents`` and ``links`` that hold it, ``best`` if no pair of ``a_id`` is in more documents."""
    counts = postings.groupBy("a_id", "b_id").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    highest = F.max("documents").over(Window.partitionBy("a_id"))  # at most one row per id of the second tokenizer
    return counts.withColumn("best", F.col("documents") == highest)


def align_tokenizers(
    docs: DataFrame,
    byte_level_file: str,
    piece_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_groups: bool = True,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, scored by how common their links are.

    The first file is a byte-level vocabulary, the second a sentence-piece model that adds a space before the text;
    the first gets the same space. Per document: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``
    (see :func:`link_index`), ``n_best`` (links whose pair is in more documents than, or as many as, any other pair of
    its first id) and ``count_sum`` (over links, the number of documents that hold the pair).

    A text that is null or empty, or that one of the tokenizers changes, has no tokens: zeros and ''. Every row
    counts as a document, also where an id repeats. Other columns are ignored; an empty table gives an empty result.
    """
    documents, postings = link_index(docs, byte_level_file, piece_file, id_col, text_col, whole_groups, block_entries)
    pairs = linked_pairs(postings).select("a_id", "b_id", "documents", "best")
    weighted = postings.select("block", "a_id", "b_id", "bitmaps").join(pairs, ["a_id", "b_id"])
    scores = weighted.select("block", "documents", "best", "bitmaps").groupBy("block").applyInArrow(
        _scored, "block long, place int, n_best long, count_sum long"
    )
    scored = documents.join(scores, ["block", "place"], "left")
    return scored.select(
        id_col,
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups",
    )
