"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.llm.simhash import lowest_linked
from nextoffer.llm.tables import shard_count, shard_of
from nextoffer.operators.graph import connected_components
from nextoffer.sources.scratch import stored

# At cosine 0.98 (distance 0.2) one table finds a pair with probability 0.26, all tables with 0.9999.
TABLES, PROJECTIONS, WIDTH = 32, 12, 1.5
BLOCK = 2000  # members of a bucket that are compared with each other in one task
ROWS_PER_SHARD = 20_000
PAIRS_AT_ONCE = 100_000


def bucket_numbers(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Bucket of every unit vector in every table: quantised random projections, hashed."""
    random = np.random.default_rng(seed)
    lines = random.normal(size=(vectors.shape[1], TABLES * PROJECTIONS))
    cells = np.floor((vectors @ lines) / WIDTH + random.uniform(size=TABLES * PROJECTIONS)).astype(np.int64)
    factors = random.integers(1, 1 << 62, size=(TABLES, PROJECTIONS)) * 2 + 1
    return (cells.reshape(len(vectors), TABLES, PROJECTIONS) * factors).sum(axis=2)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of unit length, in double precision."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def vector_links(vectors: DataFrame, threshold: float = 0.98, seed: int = 11) -> DataFrame:
    """Links between vectors of the same label with a cosine of at least ``threshold``.

    ``vectors`` has ``vec_id, embedding, label``. Returns ``vec_id, n_links,
    component_id, kept``: how many other vectors it is linked with, the
    smallest id reachable over links, and whether that is its own.

    Labels that are null, and vectors that are null, empty, zero or hold null,
    infinite or NaN components, link with nothing. Vectors of different length
    never link. Equal vectors of a label are hashed and compared once and
    weigh by their number. Repeated ids are vectors of their own that share
    an id. An empty table gives an empty result.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("v")
    )
    sound = (
        F.col("label").isNotNull()
        & (F.size("v") > 0)
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0)
    )
    rows = stored(rows.withColumn("v", F.when(F.coalesce(sound, F.lit(False)), F.transform("v", lambda x: x + 0.0))), "vectors")
    classes = stored(
        rows.where("v is not null").groupBy("label", "v").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies")), "vector-classes"
    )
    found = stored(links_of_classes(classes, threshold, seed), "vector-links")
    others = found.groupBy("a").agg(F.sum("others").alias("others"))
    linked = connected_components(found.select("a", "b"))
    grouped = (
        classes.join(others, classes["class"] == others["a"], "left")
        .join(linked, classes["class"] == linked["node"], "left")
        .select("label", "v", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component"))
    )
    return rows.join(grouped, ["label", "v"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def links_of_classes(classes: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Rows ``a, b, others``: ``a`` has that many linked vectors here, and reaches ``b``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("v")])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                buckets = bucket_numbers(unit_vectors(part.column("v")), seed)
                table = np.tile(np.arange(TABLES), len(buckets))
                yield pa.record_batch(
                    [part.column("class").take(pa.array(np.repeat(np.arange(len(buckets)), TABLES))), part.column("label").take(pa.array(np.repeat(np.arange(len(buckets)), TABLES))),
                     pa.array(table, pa.int32()), pa.array(np.full(len(table), size), pa.int32()), pa.array(buckets.ravel())],
                    ["class", "label", "t", "size", "cell"],
                )

    cells = classes.select("class", "label", "v").mapInArrow(hashed, "class long, label string, t int, size int, cell long")
    cells = stored(cells.select("class", "t", F.xxhash64("label", "size", "t", "cell").alias("bucket")), "vector-buckets")
    shared = cells.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    # A bucket beyond one block is cut into blocks, and every two blocks meet in a task of their own.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    members = (
        cells.join(shared, "bucket")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("class", F.lit(seed)), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("class", "t", "own", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), (F.col("own") == F.col("other")).alias("alone"))
    )
    members = stored(members, "vector-meetings")
    shards = shard_count(members.count(), ROWS_PER_SHARD)

    def compare(group: pa.Table) -> pa.Table:
        return linked_pairs(group, threshold, seed)

    return (
        members.join(classes.select("class", "v", "copies"), "class")
        .withColumn("shard", shard_of("meeting", shards))
        .groupBy("shard")
        .applyInArrow(compare, "a long, b long, others long")
    )


def linked_pairs(group: pa.Table, threshold: float, seed: int) -> pa.Table:
    """Compare all vectors that meet in a bucket; a pair counts in its first common table only."""
    sizes = np.array([len(v) for v in group.column("v")])
    parts = [pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "others": pa.array([], pa.int64())})]
    for size in np.unique(sizes):
        part = group.filter(pa.array(sizes == size))
        part = part.take(pa.array(np.argsort(part.column("meeting").to_numpy(), kind="stable")))
        meeting, table, own, ids, copies = (part.column(c).to_numpy() for c in ("meeting", "t", "own", "class", "copies"))
        alone = part.column("alone").to_numpy(zero_copy_only=False)
        vectors = unit_vectors(part.column("v"))
        buckets = bucket_numbers(vectors, seed)
        i_all, j_all = [], []
        at, step = np.arange(len(meeting)), 1
        while len(at := at[at + step < len(meeting)]) and len(at := at[meeting[at] == meeting[at + step]]):
            for k in range(0, len(at), PAIRS_AT_ONCE):
                i = at[k : k + PAIRS_AT_ONCE]
                i = i[alone[i] | (own[i] != own[i + step])]
                j = i + step
                close = np.einsum("ij,ij->i", vectors[i], vectors[j]) >= threshold
                i, j = i[close], j[close]
                first = np.argmax(buckets[i] == buckets[j], axis=1) == table[i]
                i_all.append(i[first])
                j_all.append(j[first])
            step += 1
        i, j = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (i_all, j_all))
        unique, place = np.unique(ids, return_inverse=True)
        others = np.zeros(len(unique), np.int64)
        np.add.at(others, place[i], copies[j])
        np.add.at(others, place[j], copies[i])
        lowest = unique[lowest_linked(len(unique), place[i], place[j])]
        some = others > 0
        parts.append(pa.table({"a": unique[some], "b": lowest[some], "others": others[some]}))
    return pa.concat_tables(parts)
