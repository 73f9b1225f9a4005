"""Language identification: sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.llm.tables import map_texts, shard_count

BUCKETS = 1 << 16
ORDERS = 3
PIECE_CHARS = 1 << 18
SHARDS = 8
FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)
UNKNOWN = "und"


class CharacterGrams:
    """Hashed runs of one to three characters of many texts at once.

    Letters are lower-cased; all other characters become one kind of gap, and
    runs that start with two gaps are left out.
    """

    def __init__(self) -> None:
        every = map(chr, range(sys.maxunicode + 1))
        self.code = np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in every), np.uint32)

    def pieces(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Groups of texts: first, last, buckets (orders x places), places where texts start, letters before each."""
        sizes = np.cumsum(pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(column):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + PIECE_CHARS, "right")))
            yield first, last, *self.grams([t or "" for t in column.slice(first, last - first).to_pylist()])
            first = last

    def grams(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gap = "\0" * ORDERS
        raw = (gap.join(texts) + gap).encode("utf-32-le", "surrogatepass")
        codes = self.code[np.frombuffer(raw, np.uint32)]
        starts = np.concatenate([[0], np.cumsum([len(t) + ORDERS for t in texts])])
        letters = np.concatenate([[0], np.cumsum(codes > 0)])[starts]
        n = len(codes) - ORDERS + 1
        buckets, mixed = np.empty((ORDERS, len(codes)), np.int32), np.zeros(len(codes), np.uint32)
        for k in range(ORDERS):
            mixed[:n] += (codes[k : k + n] + np.uint32(k + 1)) * FACTORS[k]
            spread = mixed ^ (mixed >> np.uint32(15))
            buckets[k] = (spread * np.uint32(2146121005)) >> np.uint32(16)
            buckets[k][buckets[k] == 0] = 1
        empty = np.concatenate([(codes[:-1] == 0) & (codes[1:] == 0), [True]])
        buckets[:, empty] = 0  # bucket 0 has no weight
        return buckets, starts, letters


@dataclass
class LanguageModel:
    """Languages, a weight per bucket and language (inverse document frequency included) and temperature."""

    languages: list[str]
    weights: np.ndarray
    temperature: float


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, over the whole table, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, found, texts = CharacterGrams(), np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for first, last, buckets, starts, _ in grams.pieces(batch.column("text")):
                texts += last - first
                for a, b in zip(starts[:-1], starts[1:], strict=True):
                    seen = np.zeros(BUCKETS, bool)
                    seen[buckets[:, a:b].ravel()] = True
                    found += seen
        found[0] = texts
        some = np.flatnonzero(found)
        yield pa.record_batch([pa.array(some), pa.array(found[some])], ["bucket", "n"])

    rows = docs.where("text is not null").select(F.col("text").cast("string")).transform(map_texts, count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(BUCKETS, np.int64)
    frequency[[r.bucket for r in rows]] = [r.n for r in rows]
    return frequency, int(frequency[0])


def features(buckets: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of one text and their TF-IDF values, terms counted relative to the text's length."""
    counts = np.bincount(buckets.ravel(), minlength=BUCKETS)
    counts[0] = 0
    found = np.flatnonzero(counts)
    return found, counts[found] / max(1, counts.sum()) * idf[found]


class FtrlLearner:
    """Follow-the-regularised-leader for multinomial logistic regression with elastic-net penalties."""

    def __init__(self, classes: int, rate: float = 0.5, l1: float = 2e-4, l2: float = 1e-4) -> None:
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.z, self.n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((1e-3 + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        scores = values @ weights
        chances = np.exp(scores - scores.max())
        chances /= chances.sum()
        chances[label] -= 1
        gradient = values[:, None] * chances
        grown = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.rate * weights
        self.n[at] = grown


def fit_language_model(labelled: DataFrame, sample_rows: int = 8000, passes: int = 3, seed: int = 3) -> LanguageModel:
    """Learn languages from ``text`` and ``lang``.

    Document frequencies cover all labelled rows. The weights are fitted on about
    ``sample_rows`` of them, chosen by a hash of the text: several learners
    take a share each and their weights are averaged. A tenth of the sample is
    kept aside; the temperature that suits it best turns scores into
    probabilities.
    """
    rows = labelled.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    frequency, total = document_frequencies(rows)
    languages = [r.lang for r in rows.groupBy("lang").count().orderBy("lang").collect()]
    idf = np.log((1 + total) / (1 + frequency)) + 0.1
    places = {language: k for k, language in enumerate(languages)}
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32), 1.0)
    thin = shard_count(total, sample_rows)
    draw = F.xxhash64("text", F.lit(seed))
    sample = rows.where(F.pmod(draw, F.lit(thin)) == 0).withColumn("shard", F.pmod(F.shiftright(draw, 20), F.lit(SHARDS + 1)).cast("int"))

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = CharacterGrams()
        for batch in batches:
            for k, text in enumerate(batch.column("text").to_pylist()):
                found, values = features(grams.grams([text])[0], idf)
                yield pa.record_batch(
                    [batch.column("shard").slice(k, 1), batch.column("lang").slice(k, 1), pa.array([found.astype(np.int32).tobytes()]), pa.array([values.astype(np.float32).tobytes()])],
                    ["shard", "lang", "found", "vals"],
                )

    sample = sample.transform(map_texts, compact, "shard int, lang string, found binary, vals binary")

    def unpack(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray, int]]:
        columns = (table.column(c).to_pylist() for c in ("found", "vals", "lang"))
        return [(np.frombuffer(f, np.int32), np.frombuffer(v, np.float32).astype(float), places[lang]) for f, v, lang in zip(*columns, strict=True)]

    def fit(group: pa.Table) -> pa.Table:
        examples, learner = unpack(group), FtrlLearner(len(languages))
        random = np.random.default_rng(seed)
        for _ in range(passes):
            for k in random.permutation(len(examples)):
                learner.learn(*examples[k])
        return pa.table({"n": [len(examples)], "weights": [learner.weights().astype(np.float32).tobytes()]})

    fitted = sample.where(F.col("shard") < SHARDS).groupBy("shard").applyInArrow(fit, "n long, weights binary").collect()
    weights = np.zeros((BUCKETS, len(languages)))
    for r in fitted:
        weights += np.frombuffer(r.weights, np.float32).reshape(weights.shape) * (r.n / sum(x.n for x in fitted))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = unpack(pa.Table.from_batches([batch]))
            yield pa.record_batch([pa.array([(v @ weights[f]).tolist() for f, v, _ in examples], pa.list_(pa.float64())), pa.array([y for _, _, y in examples], pa.int32())], ["scores", "label"])

    aside = sample.where(F.col("shard") == SHARDS).transform(map_texts, score, "scores array<double>, label int").collect()
    temperature = best_temperature(np.array([r.scores for r in aside]), np.array([r.label for r in aside])) if aside else 1.0
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), temperature)


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are most likely.

    One label in a hundred counts as possibly wrong, so a sample without a
    single error doesn't lead to certainty.
    """
    doubt = 0.01

    def loss(t: float) -> float:
        scaled = scores / t
        top = scaled.max(axis=1)
        right = scaled[np.arange(len(labels)), labels] * (1 - doubt) + scaled.mean(axis=1) * doubt
        return float(np.mean(np.log(np.exp(scaled - top[:, None]).sum(axis=1)) + top - right))

    return float(min(np.geomspace(0.02, 20, 200), key=loss))


def identify(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Language of every whole text: ``document, lang_pred, score``.

    ``document`` holds the columns named in ``keep``, so none of them can
    clash with the new ones. The score is the calibrated probability of the
    language. Texts that are null or have no letter, and all texts if the
    model knows no language, are ``und`` with score 0. An empty table stays
    empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.temperature))
    carried = "text" in keep and docs.schema["text"].dataType.simpleString() == "string"
    rows = docs.select(F.struct(*keep).alias("document"), *([] if carried else [F.col("text").cast("string")]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, (languages, weights, temperature) = CharacterGrams(), shared.value
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            texts = batch.column("document").field("text") if carried else batch.column("text")
            best, chance = np.full(batch.num_rows, len(languages)), np.zeros(batch.num_rows)
            for first, last, buckets, starts, letters in grams.pieces(texts) if languages else ():
                sums = sum(np.add.reduceat(weights.take(row, axis=0), starts[:-1], axis=0) for row in buckets)
                terms = np.add.reduceat((buckets[0] > 0).astype(np.int64), starts[:-1]) * ORDERS
                scaled = sums / np.maximum(1, terms)[:, None] / temperature
                chances = np.exp(scaled - scaled.max(axis=1, keepdims=True))
                some = np.diff(letters) > 0
                best[first:last][some] = chances.argmax(axis=1)[some]
                chance[first:last][some] = (chances.max(axis=1) / chances.sum(axis=1))[some]
            columns = [batch.column("document"), pa.array(names[best], pa.string()), pa.array(chance)]
            yield pa.record_batch(columns, ["document", "lang_pred", "score"])

    return rows.transform(map_texts, predict, rows.select("document").schema.add("lang_pred", "string").add("score", "double"))
