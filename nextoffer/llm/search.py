"""Ranked search: the best documents for each item of a query set, found in quadtrees of term impacts.

A shard of documents is a grid with a row per term and a column per document;
a cell holds the impact of the term in the document. A compressed quadtree
over the grid keeps the largest impact of every square that isn't empty. An
item follows the rows of all its terms down the tree at once: the weighted
maxima of a range of documents bound every score in it, the most promising
ranges are opened first, and ranges that can't reach the best documents found
so far are never opened.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextoffer.llm.tables import map_texts, shard_count, shard_of
from nextoffer.llm.words import term_reader
from nextoffer.sources.scratch import scratch_folder, stored

BLOCK_TERMS = 1_000_000  # different terms of items that are searched in one pass over the documents
SHARD_CELLS = 4_000_000
SHARD_DOCUMENTS = 1 << 14
OPEN_CELLS = 1 << 25  # bound of documents in a shard x terms of the longest item
WAVE = 512
LAST_ID = np.iinfo(np.int64).max
U64 = np.uint64


def spread_bits(numbers: np.ndarray) -> np.ndarray:
    """Put a zero before every bit of numbers below 2^31."""
    out = numbers.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        out = (out | (out << shift)) & mask
    return out


class ImpactTree:
    """Quadtree over ``rows`` x ``columns`` whose nodes hold the largest value of their square.

    Rows are spread over the whole height of the square grid, so small squares
    hold a single row. Node 0 stands for every empty square.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, n_columns: int) -> None:
        self.height = max(n_rows - 1, n_columns - 1, 1).bit_length()
        self.row_shift = self.height - max(n_rows - 1, 0).bit_length()
        codes = spread_bits(rows << self.row_shift) << 1 | spread_bits(columns)
        order = np.argsort(codes)
        codes, tops = codes[order], values[order]
        levels = [(np.zeros(len(codes), np.uint8), np.zeros(len(codes), np.int64), tops)]
        for _ in range(self.height):
            parents = codes >> 2
            first = np.flatnonzero(np.diff(parents, prepend=-1))
            kinds = np.bitwise_or.reduceat(np.left_shift(1, codes & 3).astype(np.uint8), first)
            tops = np.maximum.reduceat(tops, first)
            levels.append((kinds, first, tops))
            codes = parents[first]
        before = 1
        kinds, firsts, tops = [np.zeros(1, np.uint8)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        for kind, first, top in reversed(levels):
            before += len(kind)
            kinds.append(kind)
            firsts.append(first + before)
            tops.append(top)
        self.kinds, self.firsts, self.tops = np.concatenate(kinds), np.concatenate(firsts).astype(np.int32), np.concatenate(tops)
        every = np.arange(16, dtype=np.uint8)[:, None]
        self.rank = np.bitwise_count(every & ((1 << np.arange(4)) - 1).astype(np.uint8)).astype(np.int32)

    def halves(self, nodes: np.ndarray, rows: np.ndarray, depth: int) -> np.ndarray:
        """Nodes (ranges x terms) of both halves of every range of columns, each on the rows' way down."""
        half = (rows << self.row_shift) >> (self.height - 1 - depth) & 1
        kinds, firsts = self.kinds[nodes], self.firsts[nodes]
        found = []
        for right in (0, 1):
            quarter = half * 2 + right
            found.append(np.where(kinds >> quarter & 1, firsts + self.rank[kinds, quarter], 0))
        return np.stack(found, axis=1).reshape(-1, nodes.shape[1])

    def best_columns(self, rows: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` columns with the largest weighted sums above 0 over ``rows``, and the sums; ties go to the left."""
        best, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting = [(0, 0, 0, np.zeros(1, np.int64), np.ones((1, len(rows)), np.int32), np.full(1, np.iinfo(np.int64).max))]
        turn = 0
        while waiting:
            _, _, depth, starts, nodes, bounds = heapq.heappop(waiting)
            if len(best) == top:
                some = (bounds > sums[-1]) | ((bounds == sums[-1]) & (starts < best[-1]))
                starts, nodes = starts[some], nodes[some]
            nodes = self.halves(nodes, rows, depth)
            starts = (starts[:, None] + np.array([0, 1 << (self.height - 1 - depth)])).ravel()
            bounds = self.tops[nodes] @ weights
            some = np.flatnonzero(bounds > 0)
            if depth + 1 == self.height:
                best, sums = np.concatenate([best, starts[some]]), np.concatenate([sums, bounds[some]])
                order = np.lexsort((best, -sums))[:top]
                best, sums = best[order], sums[order]
                continue
            if len(best) == top:
                some = some[bounds[some] >= sums[-1]]
            some = some[np.argsort(-bounds[some], kind="stable")]
            for k in range(0, len(some), WAVE):
                part = some[k : k + WAVE]
                turn += 1
                heapq.heappush(waiting, (-int(bounds[part[0]]), turn, depth + 1, starts[part], nodes[part], bounds[part]))
        return best, sums


@dataclass
class Items:
    """Items of one block: their ids, and the places of their terms in the sorted ``terms``."""

    terms: np.ndarray
    ids: list
    wanted: list[np.ndarray] = field(default_factory=list)


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term``: the different terms of every item, as hashes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = term_reader()
        for batch in batches:
            for piece in reader.pieces(batch.column("text")):
                rows = piece.first + np.repeat(np.arange(piece.last - piece.first), np.diff(piece.bounds))
                yield pa.record_batch([batch.column("item_id").take(pa.array(rows)), pa.array(piece.hashes.view(np.int64))], ["item_id", "term"])

    rows = items.select("item_id", F.col("text").cast("string"))
    return rows.transform(map_texts, read, rows.select("item_id").schema.add("term", "long")).distinct()


def read_block(terms: DataFrame) -> Items:
    table = terms.orderBy("item_id", "term").toArrow()
    keys, place = np.unique(table.column("term").to_numpy().view(U64), return_inverse=True)
    ids = table.column("item_id").to_pylist()
    block = Items(keys, [])
    for k, item in enumerate(ids):
        if not k or item != ids[k - 1]:
            block.ids.append(item)
            block.wanted.append([])
        block.wanted[-1].append(place[k])
    block.wanted = [np.array(w) for w in block.wanted]
    return block


def term_counts(docs: DataFrame, keys: np.ndarray) -> DataFrame:
    """``doc_id, size, terms, counts``: number of terms of every document, and which of ``keys`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, wanted = term_reader(), shared.value
        for batch in batches:
            for piece in reader.pieces(batch.column("text")):
                at = np.minimum(np.searchsorted(wanted, piece.hashes), len(wanted) - 1)
                found = np.flatnonzero(wanted[at] == piece.hashes)
                rows = np.searchsorted(piece.bounds, found, "right") - 1
                cells, counts = np.unique(rows * len(wanted) + at[found], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(piece.last - piece.first + 1) * len(wanted)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(c.astype(np.int32))) for c in (cells % len(wanted), counts)]
                sizes = pa.array(np.diff(piece.bounds).astype(np.int64))
                yield pa.record_batch([batch.column("doc_id").slice(piece.first, piece.last - piece.first), sizes, *lists], ["doc_id", "size", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.transform(map_texts, read, "doc_id long, size long, terms array<int>, counts array<int>")


def documents_with(found: DataFrame, n_terms: int) -> np.ndarray:
    """Number of documents that hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["term", "n"])

    sums = found.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(n_terms, np.int64)
    holding[sums.column("term").to_numpy()] = sums.column("n").to_numpy()
    return holding


def search_block(docs: DataFrame, block: Items, top: int) -> DataFrame:
    """``item, doc_id, score``: the best documents of every shard for every item of the block."""
    found = stored(term_counts(docs, block.terms), "term-counts")
    documents, words, cells = found.agg(F.count_if(F.col("size") > 0), F.sum("size"), F.sum(F.size("terms"))).first()
    holding = documents_with(found, len(block.terms))
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    per_shard = max(1, min(SHARD_DOCUMENTS, OPEN_CELLS // max(map(len, block.wanted))))
    shards = max(shard_count(documents, per_shard), shard_count(cells, SHARD_CELLS))
    shared = docs.sparkSession.sparkContext.broadcast((block.wanted, weights))

    def search(group: pa.Table) -> pa.Table:
        wanted, weights = shared.value
        group = group.take(pa.array(np.argsort(group.column("doc_id").fill_null(LAST_ID).to_numpy(), kind="stable")))
        lists = group.column("terms").combine_chunks()
        terms, counts = lists.flatten().to_numpy(), group.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        columns = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        damped = 100 - 50 + 50 * group.column("size").to_numpy() * documents // words
        impacts = 1_000_000_000 * counts // (1000 * counts + 20 * damped[columns])
        # Terms that equally many documents hold become neighbours, so large squares are either full or empty.
        present = np.bincount(terms, minlength=len(weights))
        place = np.empty(len(weights), np.int64)
        order = np.argsort(-present, kind="stable")
        place[order] = np.arange(len(order))
        tree = ImpactTree(place[terms], columns, impacts, int((present > 0).sum()), len(lists))
        items, best, scores = [], [], []
        for k, own in enumerate(wanted):
            own = own[present[own] > 0]
            if len(own):
                at, sums = tree.best_columns(place[own], weights[own], top)
                items.append(np.full(len(at), k))
                best.append(at)
                scores.append(sums)
        if not items:
            return pa.table({"item": pa.array([], pa.int64()), "doc_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        return pa.table({"item": np.concatenate(items), "doc_id": group.column("doc_id").take(pa.array(np.concatenate(best))), "score": np.concatenate(scores)})

    some = found.where(F.size("terms") > 0).withColumn("shard", shard_of("doc_id", shards))
    return some.groupBy("shard").applyInArrow(search, "item long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of every item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Terms are runs of letters and digits, with A-Z
    lower-cased. A document scores the sum of its impacts (term frequency,
    damped for long documents) times the terms' weights (rare terms weigh
    more), in whole numbers. Equal scores are ranked by ascending id, rows
    without an id last. Null texts have no terms. Rows that share an
    ``item_id`` are one item with the terms of all of them; repeated rows of
    ``docs`` are documents of their own. Items without a match give no row.
    """
    spark = docs.sparkSession
    terms = stored(item_terms(items), "item-terms")
    blocks = shard_count(terms.count(), BLOCK_TERMS)
    folder = scratch_folder(spark, "search")
    found = None
    for b in range(blocks):
        block = read_block(terms.where(shard_of("item_id", blocks) == b))
        if not block.ids:
            continue
        ids = spark.createDataFrame(list(enumerate(block.ids)), terms.select(F.lit(0).alias("item"), "item_id").schema)
        part = search_block(docs, block, top).join(ids, "item").select("item_id", "doc_id", "score")
        part.write.parquet(f"{folder}/block={b}")
        found = part.schema
    if found is None:
        return terms.select("item_id", F.lit(0).alias("rank"), F.col("term").alias("doc_id"), F.col("term").alias("score")).limit(0)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    every = spark.read.schema(found).parquet(f"{folder}/block=*")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
