"""Count greedy word pieces in linear time, without building them.

Greedy splitting takes the longest vocabulary entry at the start of a word,
then again at the start of the rest. A trie of the vocabulary does this in one
pass: where a node cannot be followed further, its failure link leads to the node
of what is left after the longest entries are taken off, and a number stored
with the link says how many entries that were.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import small_batches

_CACHED_CHUNKS = 400_000


class PieceCounter:
    """Number of greedy pieces of a word.

    ``pieces`` are strings; ``end`` marks entries that close a word, which then
    match only there. A character that no entry covers counts as a piece of its own.
    """

    def __init__(self, pieces: list[str], end: str = "</w>") -> None:
        self.children: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            symbols = list(piece.removesuffix(end)) if piece != end else []
            if not symbols:
                continue
            if piece.endswith(end):
                symbols[-1] += end
            node = 0
            for symbol in symbols:
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.children)
                    self.children.append({})
                    whole.append(False)
                node = self.children[node][symbol]
            whole[node] = True
        self.end = end
        self.fail, self.popped = [-1] * len(whole), [0] * len(whole)
        level = [(0, symbol, child) for symbol, child in self.children[0].items()]
        while level:
            below = []
            for parent, symbol, node in level:
                if whole[node]:
                    self.fail[node], self.popped[node] = 0, 1
                else:
                    self.fail[node], self.popped[node] = self._follow(self.fail[parent], self.popped[parent], symbol)
                below += [(node, s, child) for s, child in self.children[node].items()]
            level = below

    def _follow(self, node: int, popped: int, symbol: str) -> tuple[int, int]:
        """Take off entries from ``node`` until ``symbol`` can follow."""
        while node >= 0:
            after = self.children[node].get(symbol)
            if after is not None:
                return after, popped
            popped += self.popped[node]
            node = self.fail[node]
        return -1, popped

    def count(self, word: str) -> int:
        """Pieces of one word; 0 for an empty one."""
        if not word:
            return 0
        node, total = 0, 0
        for symbol in [*word[:-1], word[-1] + self.end]:
            after = self.children[node].get(symbol)
            if after is None:
                after, total = self._follow(node, total, symbol)
                if after < 0:  # unknown character
                    after, total = 0, total + 1
            node = after
        while node > 0:
            total += self.popped[node]
            node = self.fail[node]
        return total


def _counter(tokenizer_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        counter = PieceCounter(list(model["vocab"]), model.get("end_of_word_suffix") or "")
        tokenizer = Tokenizer.from_file(tokenizer_file)
        known: dict[str, tuple[int, int]] = {}
        for batch in small_batches(batches, "text"):
            if len(known) > _CACHED_CHUNKS:
                known = {}
            chunks = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
            coded = pc.dictionary_encode(chunks.flatten())
            sizes = np.zeros((len(coded.dictionary), 2), dtype=np.int64)
            for i, chunk in enumerate(coded.dictionary.to_pylist()):
                if chunk not in known:
                    words = [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(chunk))]
                    known[chunk] = (len(words), sum(map(counter.count, words)))
                sizes[i] = known[chunk]
            sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(sizes[np.asarray(coded.indices)], axis=0)])
            offsets = np.asarray(chunks.offsets) - chunks.offsets[0].as_py()
            totals = np.diff(sums[offsets], axis=0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals[:, 0]), pa.array(totals[:, 1])], ["id", "n_words", "n_tokens"])

    return count


def greedy_token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, ``n_words`` and ``n_tokens``, the number of greedy vocabulary pieces of all words.

    ``tokenizer_file`` is a JSON tokenizer that splits text into words at white
    space and finer; its vocabulary and its splitting are used, not its merges.
    Null and empty texts count 0. Repeated rows are counted alike, an empty
    table gives an empty result, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_counter(tokenizer_file), f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)
