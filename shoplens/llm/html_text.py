"""Main text of web pages, by a conditional random field over their text blocks.

A page is a row of leaf blocks: pieces of text between block-level tags. Each
is described by the tags and class words around it and by its text. A
linear-chain conditional random field, fitted on labelled pages, weighs these features
and how blocks follow each other; the Viterbi path says which blocks are main text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import small_batches

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td"
    " tfoot th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW_TAGS = frozenset("script style template noscript textarea iframe svg".split())
# An opening tag of these also closes an open one of the same kind.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_NAMES = re.compile(r"\b(class|id|role|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """Text of a leaf block, its features, and whether the page labels it as main text."""

    text: str
    features: frozenset[str]
    main: bool = False


@dataclass
class _Open:
    tag: str
    names: list[str] = field(default_factory=list)
    main: bool | None = None


def _text_features(text: str, linked: int) -> list[str]:
    size = len(text)
    length = "tiny" if size < 25 else "short" if size < 80 else "medium" if size < 300 else "long"
    found = ["text:" + length]
    if 2 * linked > size:
        found.append("text:links")
    if text[-1:] in ".!?:":
        found.append("text:sentence")
    if "\N{COPYRIGHT SIGN}" in text:
        found.append("text:copyright")
    return found


def leaf_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without scripts, styles, comments and markup.

    Character references are decoded, white space within a block becomes one
    space, and empty blocks are left out. Tags that are never closed, or closed twice, do no harm.
    """
    blocks: list[Block] = []
    stack: list[_Open] = []
    parts: list[str] = []
    linked = 0

    def close_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            around = [f"in:{x.tag}" for x in stack if x.tag in BLOCK_TAGS] + [f"name:{n}" for x in stack for n in x.names]
            labels = [x.main for x in stack if x.main is not None]
            blocks.append(Block(text, frozenset(around + _text_features(text, linked)), bool(labels and labels[-1])))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if any(x.tag == "a" for x in stack[-3:]):
            linked += len(text)

    at = 0
    while at < len(page):
        found = _MARKUP.search(page, at)
        if not found:
            add(page[at:])
            break
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        closing, tag, rest = found.group(1), (found.group(2) or "").lower(), found.group(3)
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if tag in RAW_TAGS:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID_TAGS:
            continue
        if tag in CLOSES_ITSELF:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if stack[i].tag in BLOCK_TAGS:
                    break
        opened = _Open(tag)
        for name, *values in _NAMES.findall(rest) if rest else ():
            value = next(filter(None, values), "").lower()
            if name.lower() == "data-main":
                opened.main = value == "yes"
            else:
                opened.names += re.findall(r"[a-z]+", value)
        stack.append(opened)
    close_block()
    return blocks


@dataclass
class BlockTagger:
    """Weights of the field: per feature and state, per pair of neighbouring states, per first state."""

    numbers: dict[str, int]
    weights: np.ndarray  # features x 2; the last row is the bias
    steps: np.ndarray  # 2 x 2
    first: np.ndarray  # 2

    def scores(self, features: frozenset[str]) -> np.ndarray:
        known = [self.numbers[f] for f in features if f in self.numbers]
        return self.weights[known].sum(axis=0) + self.weights[-1]

    def decode(self, blocks: list[Block], seen: dict[frozenset[str], tuple[float, float]]) -> list[bool]:
        """Most probable labels of all blocks together; ``seen`` keeps scores between pages."""
        if not blocks:
            return []
        (s00, s01), (s10, s11) = self.steps.tolist()
        other, main = self.first.tolist()
        back: list[tuple[bool, bool]] = []
        for number, block in enumerate(blocks):
            if block.features not in seen:
                seen[block.features] = tuple(self.scores(block.features).tolist())
            now_other, now_main = seen[block.features]
            if number:
                back.append((main + s10 > other + s00, main + s11 > other + s01))
                other, main = max(other + s00, main + s10), max(other + s01, main + s11)
            other, main = other + now_other, main + now_main
        labels = [main > other]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit_tagger(pages: list[str], rounds: int = 150, rate: float = 0.5, decay: float = 1e-4) -> BlockTagger:
    """Fit the field on pages whose main elements carry the attribute ``data-main="yes"`` (``"no"`` inside them for the rest).

    Gradient steps on the conditional likelihood, with all pages at once.
    """
    blocks = [b for b in map(leaf_blocks, pages) if b]
    numbers = {f: i for i, f in enumerate(sorted({f for page in blocks for b in page for f in b.features}))}
    size, longest = len(numbers) + 1, max(map(len, blocks))
    x = np.zeros((len(blocks), longest, size), dtype=np.float32)
    y, there = np.zeros((len(blocks), longest), dtype=int), np.zeros((len(blocks), longest), dtype=bool)
    for i, page in enumerate(blocks):
        for j, block in enumerate(page):
            x[i, j, [*(numbers[f] for f in block.features), size - 1]] = 1
            y[i, j], there[i, j] = block.main, True
    truth = np.eye(2)[y] * there[..., None]
    both = there[:, 1:] & there[:, :-1]
    true_steps = np.einsum("pia,pib->ab", truth[:, :-1] * both[..., None], truth[:, 1:])
    values = [np.zeros((size, 2)), np.zeros((2, 2)), np.zeros(2)]
    squares = [np.zeros_like(v) for v in values]
    for _ in range(rounds):
        weights, steps, first = values
        local = x @ weights
        forward, backward = np.zeros_like(local), np.zeros_like(local)
        forward[:, 0] = local[:, 0] + first
        for j in range(1, longest):
            reached = np.logaddexp.reduce(forward[:, j - 1, :, None] + steps, axis=1) + local[:, j]
            forward[:, j] = np.where(there[:, j, None], reached, forward[:, j - 1])
        for j in range(longest - 2, -1, -1):
            reached = np.logaddexp.reduce(steps + (local[:, j + 1] + backward[:, j + 1])[:, None, :], axis=2)
            backward[:, j] = np.where(there[:, j + 1, None], reached, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        marginal = np.exp(forward + backward - total[:, None, None]) * there[..., None]
        pair = forward[:, :-1, :, None] + steps + (local[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None]
        expected = (np.exp(np.minimum(pair, 0)) * both[..., None, None]).sum(axis=(0, 1))
        slopes = [np.tensordot(x, truth - marginal, axes=([0, 1], [0, 1])), true_steps - expected, (truth - marginal)[:, 0].sum(axis=0)]
        for value, square, slope in zip(values, squares, slopes):
            slope = slope / len(blocks) - decay * value
            square += slope**2
            value += rate * slope / (np.sqrt(square) + 1e-8)
    return BlockTagger(numbers, *values)


def _extractor(tagger: BlockTagger):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[frozenset[str], tuple[float, float]] = {}
        for batch in small_batches(batches, "html"):
            texts = []
            for page in batch.column("html").to_pylist():
                blocks = leaf_blocks(page or "")
                texts.append("\n".join(b.text for b, main in zip(blocks, tagger.decode(blocks, seen)) if main))
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), sizes], ["id", "url", "text", "n_chars"])

    return extract


def main_text(pages: DataFrame, tagger: BlockTagger, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: the id, the address, ``text`` (main blocks in page order, one per line) and ``n_chars``.

    A null or empty page and one without main text give an empty text. Repeated
    rows are treated alike, an empty table gives an empty result, and other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_extractor(tagger), f"id {kind}, url string, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
