"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.llm.tables import map_texts, shard_count
from nextoffer.operators.graph import connected_components
from nextoffer.sources.scratch import stored

SUBTREE = 2048  # fingerprints below a trie node that one task takes whole
STEP = 4  # levels that a larger node is opened at a time


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of ``text``; 0 if it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, runs)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the fingerprint of every text, as a signed 64-bit number."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).transform(map_texts, of_batches, "doc_id long, print long")


def node(depth: int, column: str = "print"):
    """The trie node at ``depth`` above a fingerprint: its leading bits."""
    return F.shiftrightunsigned(column, 64 - depth)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints. Pairs of trie nodes are followed
    downwards together; the differing bits of their prefixes add up, and a
    pair above the budget is dropped with everything below it. Pairs with few
    fingerprints below them are finished in one task each; others are opened
    further, so crowded regions spread over many tasks. Each task returns links that
    connect its fingerprints, not all pairs.
    """
    depth = min(64, max(1, shard_count(prints.count(), SUBTREE).bit_length()))
    nodes = prints.groupBy(node(depth).alias("x")).agg(F.count("*").alias("n"))
    flips = [sum(1 << b for b in bits) for k in range(max_bits + 1) for bits in combinations(range(depth), k)]
    partners = nodes.select("x", "n", F.explode(F.array(*[F.lit(f).cast("long") for f in flips])).alias("flip"))
    pairs = (
        partners.select("x", "n", F.col("x").bitwiseXOR(F.col("flip")).alias("y"))
        .where("x <= y")
        .join(nodes.select(F.col("x").alias("y"), F.col("n").alias("m")), "y")
        .select("x", "y", "n", "m")
    )
    tasks = None
    while True:
        pairs = stored(pairs, "node-pairs")
        small = (F.col("n") <= 2 * SUBTREE) & (F.col("m") <= 2 * SUBTREE)
        ready = pairs.where(small).select(
            "x", "y", F.lit(depth).alias("depth"), F.explode(F.array_distinct(F.array("x", "y"))).alias("node")
        )
        rows = prints.withColumn("node", node(depth)).join(ready, "node").select("x", "y", "depth", "print")
        tasks = rows if tasks is None else tasks.unionByName(rows)
        large = pairs.where(~small)
        if depth == 64 or large.isEmpty():
            break
        step = min(STEP, 64 - depth)
        depth += step
        below = prints.groupBy(node(depth).alias("c")).agg(F.count("*").alias("k"))
        below = below.withColumn("up", F.shiftrightunsigned("c", step))
        pairs = (
            large.select("x", "y")
            .join(below.select(F.col("up").alias("x"), F.col("c").alias("cx"), F.col("k").alias("n")), "x")
            .join(below.select(F.col("up").alias("y"), F.col("c").alias("cy"), F.col("k").alias("m")), "y")
            .where((F.bit_count(F.col("cx").bitwiseXOR(F.col("cy"))) <= max_bits) & (F.col("cx") <= F.col("cy")))
            .select(F.col("cx").alias("x"), F.col("cy").alias("y"), "n", "m")
        )
    def below_pair(group: pa.Table) -> pa.Table:
        return links_below(max_bits, group)

    return tasks.groupBy("x", "y", "depth").applyInArrow(below_pair, "a long, b long")


def links_below(max_bits: int, group: pa.Table) -> pa.Table:
    """Links among the fingerprints below one pair of trie nodes."""
    prints = np.unique(group.column("print").to_numpy().astype(np.int64).view(np.uint64))
    x, y, depth = (group.column(c)[0].as_py() for c in ("x", "y", "depth"))
    cut = int(np.searchsorted(prints, np.uint64((y << (64 - depth)) % (1 << 64)))) if x != y else 0
    i, j = near_pairs(prints, (0, cut or len(prints)), (cut, len(prints)), depth, (x ^ y).bit_count() if x != y else 0, max_bits)
    lowest = lowest_linked(len(prints), i, j)
    linked = np.flatnonzero(lowest != np.arange(len(prints)))
    signed = prints.view(np.int64)
    return pa.table({"a": signed[linked], "b": signed[lowest[linked]]})


def near_pairs(prints, left, right, depth: int, differing: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``max_bits`` between two subtrees of a sorted array.

    ``left`` and ``right`` are the ranges below two nodes at ``depth``, equal
    for a node with itself. All open node pairs go down one level at a time.
    """
    open_pairs = np.array([[*left, *right, differing]], np.int32)
    found = [np.empty((0, 2), np.int32)]
    while len(open_pairs):
        single = (open_pairs[:, 1] - open_pairs[:, 0] == 1) & (open_pairs[:, 3] - open_pairs[:, 2] == 1)
        ends = open_pairs[single][:, [0, 2]]
        near = np.bitwise_count(prints[ends[:, 0]] ^ prints[ends[:, 1]]) <= max_bits
        found.append(ends[near & (ends[:, 0] != ends[:, 1])])
        open_pairs = open_pairs[~single]
        if depth == 64 or not len(open_pairs):
            break
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(63 - depth)) & np.uint64(1))]).astype(np.int32)
        a, b, c, d, bits = open_pairs.T
        ab, cd, same = b - (ones[b] - ones[a]), d - (ones[d] - ones[c]), a == c
        children = [
            np.stack([a, ab, c, cd, bits], 1),
            np.stack([ab, b, cd, d, bits], 1),
            np.stack([a, ab, cd, d, bits + 1], 1),
            np.stack([ab, b, c, cd, bits + 1], 1)[~same],
        ]
        open_pairs = np.concatenate(children)
        full = (open_pairs[:, 0] < open_pairs[:, 1]) & (open_pairs[:, 2] < open_pairs[:, 3])
        open_pairs = open_pairs[full & (open_pairs[:, 4] <= max_bits)]
        depth += 1
    pairs = np.concatenate(found)
    return pairs[:, 0], pairs[:, 1]


def lowest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``n`` positions reaches over the links ``i, j``."""
    lowest = np.arange(n)
    while True:
        least = np.minimum(lowest[i], lowest[j])
        now = lowest.copy()
        np.minimum.at(now, i, least)
        np.minimum.at(now, j, least)
        now = now[now]
        if np.array_equal(now, lowest):
            return lowest
        lowest = now


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id, print, component_id``: two documents are linked if
    their fingerprints differ in at most ``max_bits`` bits, and the component
    id is the smallest document id reachable over links.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; a
    text shorter than a shingle is one shingle. Null, empty and blank texts
    have fingerprint zero and are linked like any other. Copies share a
    fingerprint and are joined through it, never pair by pair. Repeated rows
    stay repeated. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_doc"))
    linked = connected_components(near_links(distinct.select("print"), max_bits))
    grouped = distinct.join(linked.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")
    )
    first = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    of_print = grouped.join(first, "component").select("print", "component_id")
    return prints.join(of_print, "print").select("doc_id", "print", "component_id")
