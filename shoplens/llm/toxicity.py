"""Toxicity scores from the nearest labelled examples under TF-IDF cosine.

The features are the words whose use differs between toxic and clean examples
far beyond chance, weighted by their rarity in the whole collection, and one
constant feature that keeps the strength of the others visible to the cosine.
Examples with equal vectors are merged. An inverted index with a maximum per
block finds the nearest examples exactly while it skips blocks that cannot hold one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import small_batches, split_words
from shoplens.session import materialize

MAX_EXAMPLES = 20_000  # labelled rows that are fitted on; the index and the feature counts stay in proportion
MAX_TERMS = 512
LEAST_EVIDENCE = 30.0  # log-likelihood ratio that a word needs to become a feature
NEIGHBOURS = 25
_BLOCK = 64
_BATCH_BYTES = 1 << 20
_CONSTANT = 1.0


@dataclass
class BlockMaxIndex:
    """Different example vectors by feature, in blocks with the highest weight of each feature."""

    postings: np.ndarray  # features x vectors: weight of the feature in the vector
    peaks: np.ndarray  # features x blocks
    votes: np.ndarray  # vectors x (examples, toxic examples)
    examples: np.ndarray  # one example id per vector, as evidence

    @classmethod
    def build(cls, vectors: np.ndarray, votes: np.ndarray, examples: np.ndarray) -> BlockMaxIndex:
        postings = np.ascontiguousarray(vectors.T, dtype=np.float32)
        peaks = np.maximum.reduceat(postings, np.arange(0, len(vectors), _BLOCK), axis=1)
        return cls(postings, peaks, votes, examples)

    def nearest(self, features: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` vectors of highest cosine and their cosines; ties go to the lower number."""
        bounds = weights @ self.peaks[features] + 1e-6
        best, scores, least = np.zeros(0, np.int64), np.zeros(0), -1.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] < least:
                break
            own = weights @ self.postings[features, block * _BLOCK : (block + 1) * _BLOCK]
            near = np.flatnonzero(own >= least)
            best, scores = np.concatenate([best, block * _BLOCK + near]), np.concatenate([scores, own[near]])
            if len(scores) > k:
                least = np.partition(scores, -k)[-k] - 1e-6
                best, scores = best[scores >= least], scores[scores >= least]
        order = np.lexsort((best, -np.round(scores, 9)))[:k]
        return best[order], scores[order]


@dataclass
class ToxicityModel:
    """Feature hashes (sorted), their rarity weights and the example index."""

    terms: np.ndarray
    rarity: np.ndarray
    index: BlockMaxIndex
    base_rate: float

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features and unit weights of a text that holds ``terms`` so many times; the last feature is the constant one."""
        weights = np.append((1 + np.log(counts)) * self.rarity[terms], _CONSTANT)
        return np.append(terms, len(self.terms)), weights / np.sqrt((weights**2).sum())

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """Distance-weighted vote of the nearest examples, and the ids of the closest ones."""
        best, cosines = self.index.nearest(*self.vector(terms, counts), NEIGHBOURS)
        votes = self.index.votes[best].astype(float)
        before = np.concatenate([[0], np.cumsum(votes[:, 0])[:-1]])
        share = np.clip(NEIGHBOURS - before, 0, votes[:, 0]) / votes[:, 0]  # equal examples share the last places
        weight = share / (0.02 + 1 - cosines)
        ours = 1 / (0.02 + 1)  # one vote for the base rate, at the greatest distance
        score = ((weight * votes[:, 1]).sum() + ours * self.base_rate) / ((weight * votes[:, 0]).sum() + ours)
        return float(score), self.index.examples[best[:3]].tolist()


def _word_counts(texts: pa.Array, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word (its number in ``terms`` if given, else its hash) and count of the words of each text."""
    words = split_words(texts)
    rows, values = words.row, words.hash
    if terms is not None:
        at = np.minimum(np.searchsorted(terms, values), max(0, len(terms) - 1))
        known = np.flatnonzero(terms[at] == values) if len(terms) else np.zeros(0, np.int64)
        rows, values = rows[known], at[known]
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    first = np.flatnonzero(new)
    return rows[first], values[first], np.diff(first, append=len(rows))


def _example_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", _BATCH_BYTES):
        rows, terms, counts = _word_counts(batch.column("text"))
        rows = pa.array(rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(rows), batch.column("toxic").take(rows), pa.array(terms.view(np.int64)), pa.array(counts.astype(np.int32))],
            ["id", "toxic", "term", "n"],
        )


def _term_documents(terms: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs = np.zeros(len(terms), np.int64), 0
        for batch in small_batches(batches, "text", _BATCH_BYTES):
            _, found, _ = _word_counts(batch.column("text"), terms)
            total += np.bincount(found, minlength=len(terms))
            docs += batch.num_rows
        numbers = np.append(np.arange(len(terms)), -1)
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(np.append(total, docs))], ["term", "n"])

    return count


def _evidence(both: Column, toxic: Column, all_both: int, all_toxic: int) -> Column:
    """Log-likelihood ratio of a word's share in toxic examples against its share in clean ones."""

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    clean, rate = both - toxic, all_toxic / all_both
    rest_toxic, rest_clean = F.lit(all_toxic) - toxic, F.lit(all_both - all_toxic) - clean
    rest = F.lit(all_both) - both
    return 2 * (
        part(toxic, both * rate) + part(clean, both * (1 - rate)) + part(rest_toxic, rest * rate) + part(rest_clean, rest * (1 - rate))
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the features and the example index.

    ``labels`` has the id and ``toxic`` (0 or 1); rows where either is null are
    ignored, and of a repeated id one row counts. At most ``max_examples``
    labelled rows are used, chosen by a hash of the id. How rare a word is is counted over all of ``docs``.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
        .filter("id is not null and toxic in (0, 1)")
        .dropDuplicates(["id"])
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    chosen = materialize(chosen)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = texts.join(F.broadcast(chosen), "id").select(F.col("id").cast("long").alias("id"), "toxic", "text")
    words = materialize(examples.mapInArrow(_example_words, "id long, toxic int, term long, n int"))
    known = chosen.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n, n_toxic = int(known[0]), int(known[1])
    if n == 0:
        empty = BlockMaxIndex.build(np.ones((1, 1)), np.array([[1, 0]]), np.array([-1]))
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), empty, 0.0)
    per_term = words.groupBy("term").agg(F.count(F.lit(1)).alias("both"), F.sum("toxic").alias("toxic"))
    evidence = _evidence(F.col("both"), F.col("toxic"), n, n_toxic)
    telling = per_term.withColumn("evidence", evidence).filter(F.col("evidence") >= LEAST_EVIDENCE)
    top = telling.orderBy(F.desc("evidence"), "term").limit(MAX_TERMS).select("term").toPandas()["term"]
    terms = np.sort(top.to_numpy(np.int64).view(np.uint64))
    counted = texts.select("text").mapInArrow(_term_documents(terms), "term long, n long")
    in_docs = {r.term: r.n for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    n_docs = in_docs.get(-1, 0)
    rarity = np.array([np.log((1 + n_docs) / (1 + in_docs.get(t, 0))) for t in range(len(terms))])

    listed = spark_terms(words, terms)
    vectors = listed.groupBy("id").agg(F.first("toxic").alias("toxic"), F.sort_array(F.collect_list(F.struct("term", "n"))).alias("own"))
    merged = vectors.groupBy("own").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"), F.min("id").alias("id")).toPandas()
    model = ToxicityModel(terms, rarity, None, n_toxic / n)  # type: ignore[arg-type]
    plain, plain_toxic = n - int(merged["n"].sum()), n_toxic - int(merged["toxic"].sum())
    rows = [([], plain, plain_toxic, -1)] if plain else []
    rows += list(merged.sort_values("id")[["own", "n", "toxic", "id"]].itertuples(index=False, name=None))
    numbers = {int(t): i for i, t in enumerate(terms.view(np.int64))}
    dense = np.zeros((len(rows), len(terms) + 1), dtype=np.float32)
    for i, (own, *_) in enumerate(rows):
        found = np.array([numbers[x["term"]] for x in own], dtype=np.int64)
        features, weights = model.vector(found, np.array([x["n"] for x in own], dtype=float))
        dense[i, features] = weights
    alike = np.lexsort((dense[:, -1], dense[:, :-1].argmax(axis=1) if len(terms) else dense[:, -1]))  # blocks of like vectors are skipped more often
    rows, dense = [rows[i] for i in alike], dense[alike]
    votes = np.array([[r[1], r[2]] for r in rows], dtype=np.int64)
    model.index = BlockMaxIndex.build(dense, votes, np.array([r[3] for r in rows], dtype=np.int64))
    return model


def spark_terms(words: DataFrame, terms: np.ndarray) -> DataFrame:
    """Rows of ``words`` whose term is one of the (boundedly many) ``terms``."""
    table = words.sparkSession.createDataFrame(pd.DataFrame({"term": terms.view(np.int64)}), "term long")
    return words.join(F.broadcast(table), "term")


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Struct column ``score`` (0 to 1) and ``evidence`` (ids of the closest examples) for any text column."""

    @F.arrow_udf("score double, evidence array<long>")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: dict[bytes, tuple[float, list[int]]] = {}
        for column in columns:
            found = []
            whole = pa.RecordBatch.from_arrays([column], ["text"])
            for batch in small_batches(iter([whole]), "text", _BATCH_BYTES):
                rows, terms, counts = _word_counts(batch.column("text"), model.terms)
                first = np.searchsorted(rows, np.arange(batch.num_rows + 1))
                for begin, end in zip(first[:-1], first[1:]):
                    key = terms[begin:end].tobytes() + counts[begin:end].tobytes()
                    if key not in seen:
                        seen[key] = model.score(terms[begin:end], counts[begin:end].astype(float))
                    found.append(seen[key])
            scores, evidence = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``score``, ``predicted`` (1 from 0.5 on) and ``evidence``.

    Null and empty texts get the score of examples without any telling word.
    Repeated rows are scored alike; an empty table gives an empty result.
    """
    found = docs.select(F.col(id_col), toxicity_score(model, F.col(text_col)).alias("_found"))
    score = F.col("_found.score")
    return found.select(id_col, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.col("_found.evidence").alias("evidence"))


def drop_toxic_documents(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more; all columns stay as they are."""
    return docs.filter(toxicity_score(model, F.col(text_col))["score"] < 0.5)
