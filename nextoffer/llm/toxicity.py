"""Toxicity scores: a factorization machine over hashed terms.

Besides a weight, every useful term has a short vector; the product of two
terms' vectors is the weight of seeing both in one text. Pairs that are only
together toxic, or only apart, are thus learnt, which weights alone can't do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.llm.tables import map_texts, shard_count
from nextoffer.llm.words import term_reader
from nextoffer.sources.scratch import stored

FACTORS = 8


@dataclass
class ToxicityModel:
    """Sorted term hashes with their weights and vectors; terms without any are left out."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float


class MachineLearner:
    """Learns from one text at a time: its different terms and its label.

    Weights follow the regularised leader: a term that few texts hold, or whose
    texts are of both kinds, keeps weight 0 and is no part of any pair. Vectors
    take adaptive gradient steps.
    """

    def __init__(self, terms: int, rate: float = 1.0, l1: float = 10.0, l2: float = 1e-3, seed: int = 5) -> None:
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros(terms), np.zeros(terms)
        self.vectors = np.random.default_rng(seed).normal(0, 0.1, (terms, FACTORS))
        self.steps = np.full((terms, FACTORS), 0.01)
        self.bias, self.bias_steps = 0.0, 1.0

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((1 + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, at: np.ndarray, label: float) -> None:
        weights = self.weights(at)
        near = at[weights != 0]
        vectors = self.vectors[near]
        total = vectors.sum(axis=0)
        score = self.bias + weights.sum() + 0.5 * (total @ total - (vectors**2).sum())
        error = chance(score) - label
        grown = self.n[at] + error**2
        self.z[at] += error - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.rate * weights
        self.n[at] = grown
        slope = error * (total - vectors) + self.l2 * vectors
        self.steps[near] += slope**2
        self.vectors[near] -= 0.1 * slope / np.sqrt(self.steps[near])
        self.bias_steps += error**2
        self.bias -= self.rate * error / np.sqrt(self.bias_steps)


def chance(score):
    """The logistic function."""
    return 0.5 * (1 + np.tanh(score / 2))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_texts: int = 8000, passes: int = 8, min_texts: int = 4, seed: int = 5) -> ToxicityModel:
    """Learn from ``doc_id, text`` and the labels ``doc_id, toxic`` (1 or 0; other rows are ignored).

    Copies of a text count once, with their mean label. At most about
    ``sample_texts`` different texts of either label, chosen by a hash, go to
    the learner; the bias is then corrected for the share of each label that
    was chosen. Terms in fewer than ``min_texts`` of them are ignored. Without
    any labelled text every score is 0.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("key", F.xxhash64("text", F.lit(seed)))
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    texts = stored(docs.drop("text").join(labels, "doc_id").groupBy("key").agg(F.avg("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")), "labelled-texts")
    toxic = F.col("toxic") >= 0.5
    sizes = {r.label: r["count"] for r in texts.groupBy(toxic.alias("label")).count().collect()}
    thin = {label: shard_count(sizes.get(label), sample_texts) for label in (False, True)}
    chosen = F.broadcast(texts.where(F.pmod("key", F.when(toxic, thin[True]).otherwise(thin[False])) == 0))
    chosen = docs.join(chosen, ["doc_id", "key"]).select("key", "toxic", "text")

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = term_reader()
        for batch in batches:
            for piece in reader.pieces(batch.column("text")):
                terms = [np.unique(piece.hashes[a:b]).tobytes() for a, b in zip(piece.bounds[:-1], piece.bounds[1:], strict=True)]
                own = batch.slice(piece.first, piece.last - piece.first)
                yield pa.record_batch([own.column("key"), own.column("toxic"), pa.array(terms, pa.binary())], ["key", "toxic", "terms"])

    def fit(group: pa.Table) -> pa.Table:
        group = group.sort_by("key")
        texts = [np.frombuffer(t, np.uint64) for t in group.column("terms").to_pylist()]
        labels = group.column("toxic").to_numpy()
        terms, places, holding = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
        kept = np.cumsum(holding >= min_texts) - 1
        places = np.split(places, np.cumsum([len(t) for t in texts])[:-1])
        places = [kept[p[holding[p] >= min_texts]] for p in places]
        learner, random = MachineLearner(int((holding >= min_texts).sum())), np.random.default_rng(seed)
        for _ in range(passes):
            for k in random.permutation(len(texts)):
                learner.learn(places[k], labels[k])
        weights = learner.weights()
        some = np.flatnonzero(weights)
        arrays = terms[holding >= min_texts][some], weights[some], learner.vectors[some]
        return pa.table({"bias": [learner.bias], "arrays": [[a.tobytes() for a in arrays]]})

    one_each = chosen.transform(map_texts, compact, "key long, toxic double, terms binary").dropDuplicates(["key"])
    fitted = one_each.withColumn("learner", F.lit(0)).groupBy("learner").applyInArrow(fit, "bias double, arrays array<binary>").first()
    if fitted is None:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), np.empty((0, FACTORS)), -np.inf)
    terms, weights, vectors = (np.frombuffer(a, t) for a, t in zip(fitted.arrays, (np.uint64, float, float), strict=True))
    return ToxicityModel(terms, weights, vectors.reshape(-1, FACTORS), fitted.bias + np.log(thin[True] / thin[False]))


def toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Toxicity of every whole text: ``document, score, predicted``.

    ``document`` holds the columns named in ``keep``, so none of them can
    clash with the new ones. The score is the chance of label 1; ``predicted``
    is 1 from a score of 0.5. Null texts count as empty and are scored like
    texts without a known term. An empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*keep).alias("document"), F.col("text").cast("string"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, model = term_reader(), shared.value
        for batch in batches:
            scores = np.full(batch.num_rows, model.bias)
            for piece in reader.pieces(batch.column("text")) if len(model.terms) else ():
                at = np.minimum(np.searchsorted(model.terms, piece.hashes), len(model.terms) - 1)
                found = np.flatnonzero(model.terms[at] == piece.hashes)
                text = np.searchsorted(piece.bounds, found, "right") - 1
                text, term = np.divmod(np.unique(text * len(model.terms) + at[found]), len(model.terms))
                total, squares = np.zeros((2, piece.last - piece.first, FACTORS))
                np.add.at(total, text, model.vectors[term])
                np.add.at(squares, text, model.vectors[term] ** 2)
                np.add.at(scores, piece.first + text, model.weights[term])
                scores[piece.first : piece.last] += 0.5 * (total**2 - squares).sum(axis=1)
            chances = chance(scores)
            yield pa.record_batch([batch.column("document"), pa.array(chances), pa.array((chances >= 0.5).astype(np.int32))], ["document", "score", "predicted"])

    return rows.transform(map_texts, score, rows.select("document").schema.add("score", "double").add("predicted", "integer"))
