"""Phrase mining: sequences of words that occur together more often than chance, by language.

A phrase is counted at its first word. Every word position gives one window, the
longest phrase that may start there, padded to full length. Equal windows are
counted once, and a ROLLUP over their columns sums them up for every shorter
phrase, so texts are never expanded into separate lists of two, three and more words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.llm.tables import map_texts
from nextoffer.llm.words import BASE, WordReader, mixed, slices
from nextoffer.sources.scratch import stored

ENDS = b".,;:!?\n\x0b\x0c\r"  # no phrase reaches across one of these
LONGEST = 5
COLUMNS = [f"word{k}" for k in range(1, LONGEST + 1)]
FILTER_BITS = 27
FLUSH_KEYS = 1 << 20
UNKNOWN = "und"
U64 = np.uint64


@dataclass
class BatchWords:
    """All words of a batch; ``joined`` tells whether the next word follows in the same piece of text."""

    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    joined: np.ndarray
    hashes: np.ndarray
    languages: np.ndarray

    def word_keys(self) -> np.ndarray:
        return mixed(self.hashes ^ self.languages)

    def pair_keys(self) -> np.ndarray:
        """Key of every word and the next one."""
        return mixed((self.hashes ^ self.languages) * U64(BASE) + np.append(self.hashes[1:], U64(0)))

    def triple_keys(self) -> np.ndarray:
        """Key of every word and the next two."""
        return mixed(self.pair_keys() * U64(BASE) + np.append(self.hashes[2:], np.zeros(2, U64))[: len(self.hashes)])


class PhraseReader:
    """Cuts texts into words and pieces; a language counts as part of its words."""

    def __init__(self) -> None:
        self.reader = WordReader(lower=True, separators=b" \t" + ENDS)
        self.ends = np.zeros(256, bool)
        self.ends[list(ENDS)] = True

    def words(self, batch: pa.RecordBatch) -> BatchWords:
        names = batch.column("lang").dictionary_encode()
        codes = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names.dictionary.to_pylist()], U64)
        codes = codes[names.indices.to_numpy()]
        found, size = [], 0
        for piece in self.reader.pieces(batch.column("text")):
            rows = piece.first + np.repeat(np.arange(piece.last - piece.first), np.diff(piece.bounds))
            part = np.cumsum(self.ends[piece.data])[piece.starts]
            joined = np.zeros(len(rows), bool)
            joined[:-1] = (part[1:] == part[:-1]) & (rows[1:] == rows[:-1])
            places = (a.astype(np.int32) for a in (rows, piece.starts + size, piece.ends + size))
            found.append((self.reader.fold[piece.data], *places, joined, piece.hashes, codes[rows]))
            size += len(piece.data)
        if not found:
            return BatchWords(*(np.empty(0, t) for t in (np.uint8, int, int, int, bool, U64, U64)))
        return BatchWords(*map(np.concatenate, zip(*found, strict=True)))


class Frequent:
    """Marks for every word, pair and triple of words with enough occurrences.

    The marks have one fixed size for any corpus. Some rarer runs share the
    marks of frequent ones; they are told apart by the exact counts later on.
    """

    def __init__(self) -> None:
        self.bits = np.zeros(1 << (FILTER_BITS - 6), U64)

    def marked(self, keys: np.ndarray) -> np.ndarray:
        place = keys & U64((1 << FILTER_BITS) - 1)
        return (self.bits[place >> U64(6)] >> (place & U64(63)) & U64(1)).astype(bool)

    def pairs(self, words: BatchWords) -> np.ndarray:
        """Which words make a frequent pair with the next one."""
        return words.joined & self.marked(words.pair_keys())

    def triples(self, words: BatchWords) -> np.ndarray:
        """Which words make a frequent triple with the next two."""
        pairs = self.pairs(words)
        found = np.zeros(len(pairs), bool)
        found[:-1] = pairs[:-1] & pairs[1:]
        at = np.flatnonzero(found)
        found[at] = self.marked(words.triple_keys()[at])
        return found

    def add(self, docs: DataFrame, keys: Callable[[BatchWords], np.ndarray], min_count: int) -> None:
        """Count the ``keys`` of all texts and mark those with at least ``min_count`` occurrences."""
        def flushed(waiting: list[np.ndarray]) -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader, waiting = PhraseReader(), [np.empty(0, U64)]
            for batch in batches:
                waiting.append(keys(reader.words(batch)))
                if sum(map(len, waiting)) >= FLUSH_KEYS:
                    yield flushed(waiting)
                    waiting = [np.empty(0, U64)]
            yield flushed(waiting)

        frequent = docs.transform(map_texts, count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        cell = F.shiftright(F.col("key").bitwiseAND((1 << FILTER_BITS) - 1), 6).alias("cell")
        cells = frequent.groupBy(cell).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow()
        self.bits[cells.column("cell").to_numpy()] |= cells.column("bits").to_numpy().view(U64)


def frequent_runs(docs: DataFrame, min_count: int) -> Frequent:
    """Marks of the words and pairs of a corpus, then of the triples made of frequent pairs."""
    found = Frequent()
    found.add(docs, lambda words: np.concatenate([words.word_keys(), words.pair_keys()[words.joined]]), min_count)
    pairs = docs.sparkSession.sparkContext.broadcast(found)

    def triples(words: BatchWords) -> np.ndarray:
        linked = pairs.value.pairs(words)
        return words.triple_keys()[:-1][linked[:-1] & linked[1:]]

    found.add(docs, triples, min_count)
    return found


def longest_windows(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang, word1 .. word5, n``: the counted longest windows, padded with empty words.

    A window ends where the piece of text ends, and before a word that makes no
    frequent pair or triple with the words before it, as no frequent phrase
    goes on there. Rare words give windows of padding only, so that all windows
    add up to all words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_runs(docs, min_count))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, frequent = PhraseReader(), shared.value
        for batch in batches:
            words = reader.words(batch)
            n = len(words.rows)
            if not n:
                continue
            going, pairs, triples = frequent.marked(words.word_keys()), frequent.pairs(words), frequent.triples(words)
            keys, sizes = np.where(going, words.hashes, U64(0)) ^ words.languages, going.astype(np.int64)
            for k in range(1, LONGEST):
                going = going[:-1] & (pairs[:-1] if k == 1 else triples[k - 2 : -2])
                at = np.flatnonzero(going)
                keys[at] = mixed(keys[at] * U64(BASE) + words.hashes[at + k])
                sizes[at] += 1
            _, first, counts = np.unique(keys, return_index=True, return_counts=True)
            columns = []
            for k in range(LONGEST):
                at = np.minimum(first + k, n - 1)
                columns.append(slices(words.data, words.starts[at], np.where(sizes[first] > k, words.ends[at], words.starts[at])))
            yield pa.record_batch([batch.column("lang").take(pa.array(words.rows[first])), *columns, pa.array(counts)], ["lang", *COLUMNS, "n"])

    schema = ", ".join(f"{c} string" for c in ("lang", *COLUMNS)) + ", n long"
    return docs.transform(map_texts, count, schema).groupBy("lang", *COLUMNS).agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang, words, n`` of every phrase of one to five words with at least ``min_count`` occurrences.

    The row without words has the number of all words of the language.
    """
    sums = longest_windows(docs, min_count).rollup("lang", *COLUMNS).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    size = F.lit(LONGEST) - F.bit_count("left_out")
    sums = sums.select("lang", F.slice(F.array(*COLUMNS), F.lit(1), F.greatest(size, F.lit(0))).alias("words"), "n", size.alias("size"))
    whole = (F.col("size") == 0) | ((F.col("n") >= min_count) & (F.element_at("words", -1) != ""))
    return sums.where((F.col("size") >= 0) & whole).drop("size")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two to five words: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. A phrase with
    ``a`` occurrences that is cut into parts with ``l`` and ``r`` scores
    floor(1000 * a * n / (l * r)), where ``n`` is the number of words of the
    language; the lowest-scoring cut counts, the first of several. Phrases that
    never occur outside one longer phrase are left out. Null texts are empty,
    texts without a language count as ``und``, and an empty table gives no rows.
    """
    docs = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    found = stored(frequent_phrases(docs, min_count), "phrases")
    phrases = found.where(F.size("words") > 0).withColumn("phrase", F.array_join("words", " "))
    counts = phrases.select("lang", "phrase", "n")
    longer = phrases.where(F.size("words") > 2)
    inner = F.explode(F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1)))
    inside = longer.select("lang", "n", inner.alias("words")).select("lang", F.array_join("words", " ").alias("phrase"), "n")
    own = phrases.where(F.size("words") > 1).join(inside.distinct(), ["lang", "phrase", "n"], "left_anti")

    cuts = own.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"),
    )
    totals = found.where(F.size("words") == 0).select("lang", F.col("n").alias("all_words"))
    parts = (
        cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(totals, "lang")
    )
    score = F.expr("cast(1000 * a as decimal(19, 0)) * cast(all_words as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = parts.groupBy("lang", "phrase", "a", "all_words").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("all_words").alias("n"), "cut.score")
