"""Search for repeated passages: texts are cut so that equal windows meet in one task.

A window is a run of symbols (bytes or words) of fixed length. Its anchor is
the short run inside it with the smallest hash, the leftmost if several tie.
Equal windows have equal anchors at equal places, so all copies of a window are found
among the stretches that share its anchor. Stretches with an anchor that
occurs once hold nothing that is repeated and go no further.

An anchor can stand in a line that very many texts share. Its stretches are too
many for one task, so their windows are dealt out one by one, by a hash of the
whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.llm.tables import map_texts, shard_count, shard_of
from nextoffer.llm.words import RunHash, WordReader, byte_pieces, mixed
from nextoffer.sources.scratch import stored

PLACES = np.uint64((1 << 24) - 1)
NOWHERE = 1 << 62
ANYWHERE = -(1 << 63)
NO_ID = ANYWHERE + 1
RUNS = "array<struct<at: int, n: int, first: long>>"


@dataclass
class Symbols:
    """Symbols of whole texts ``first`` to ``last`` of a batch; ``bounds`` are the texts' ends.

    ``kind`` is the number type whose top bits of a code tell all symbols apart.
    """

    first: int
    last: int
    codes: np.ndarray
    bounds: np.ndarray
    kind: type


def word_symbols(texts: pa.Array) -> Iterator[Symbols]:
    for piece in WordReader(lower=False).pieces(texts):
        yield Symbols(piece.first, piece.last, piece.hashes, piece.bounds, np.uint64)


def byte_symbols(texts: pa.Array) -> Iterator[Symbols]:
    codes = mixed(np.arange(1, 257, dtype=np.uint64))
    for first, last, data, offsets in byte_pieces(texts):
        yield Symbols(first, last, codes[data], offsets, np.uint32)


def stretches(symbols: Symbols, grams: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and anchor of every run of windows that share one anchor.

    ``grams`` are the hashes of all runs of ``gram`` symbols.
    """
    if len(symbols.codes) < window:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    least = (grams & ~PLACES) | (np.arange(len(grams), dtype=np.uint64) & PLACES)
    span, reach = window - gram + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: reach - span], least[span - reach :])
    starts = np.arange(len(least))
    place = starts + ((least - starts.astype(np.uint64)) & PLACES).astype(np.int32)
    # A new stretch starts where the anchor's place changes and where a text starts; windows across a text's end are dropped.
    new = np.ones(len(place) + 1, bool)
    np.not_equal(place[1:], place[:-1], out=new[1:-1])
    cuts = np.concatenate([symbols.bounds[:-1], np.maximum(symbols.bounds[:-1], symbols.bounds[1:] - window + 1)])
    new[cuts[cuts < len(new)]] = True
    edges = np.flatnonzero(new)
    begin, windows = edges[:-1], np.diff(edges)
    end = symbols.bounds[np.searchsorted(symbols.bounds, begin, "right")]
    whole = begin + window <= end
    return begin[whole], windows[whole], grams[place[begin[whole]]]


def documents(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and ``part``, which tells apart different texts with one id; null ids become ``NO_ID``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), text).withColumn("part", F.hash("text"))


def stretch_table(docs: DataFrame, read: Callable, window: int, gram: int) -> DataFrame:
    """``doc_id, part, start, windows, anchor, content`` of every stretch; content is a hash of all its symbols."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_hash = RunHash()
        for batch in batches:
            ids, parts = batch.column("doc_id").to_numpy(), batch.column("part").to_numpy()
            for symbols in read(batch.column("text")):
                sums = run_hash.sums(symbols.codes)
                begin, windows, anchors = stretches(symbols, run_hash.neighbours(sums, gram), window, gram)
                content = run_hash.slices(sums, begin, begin + windows + window - 1)
                text = np.searchsorted(symbols.bounds, begin, "right") - 1
                columns = [ids[symbols.first + text], parts[symbols.first + text], (begin - symbols.bounds[text]).astype(np.int32), windows.astype(np.int32), anchors.view(np.int64), content.view(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], ["doc_id", "part", "start", "windows", "anchor", "content"])

    return docs.transform(map_texts, cut, "doc_id long, part int, start int, windows int, anchor long, content long")


def repeated_windows(
    docs: DataFrame,
    read: Callable,
    window: int,
    gram: int,
    across_documents: bool,
    compare: Callable[[pa.Table], pa.Table],
    per_shard: int,
) -> DataFrame:
    """``doc_id, part, removed``: runs ``at, n`` of neighbouring windows that ``compare`` finds repeated.

    ``docs`` comes from :func:`documents`. Stretches of equal content are
    compared once, however many documents hold them. ``compare`` gets one
    shard of different stretches (``anchor, content, windows, copies,
    first_doc, body``) and returns ``content`` and ``runs`` made by
    ``window_runs``: for each window the smallest document id that holds it,
    or the smallest number there is if it counts as repeated in any document.
    No anchor brings it more than ``per_shard`` symbols: the windows of more
    common anchors are counted by Spark.
    """
    rows = stretch_table(docs, read, window, gram)
    shared = F.min("doc_id") != F.max("doc_id") if across_documents else F.count("*") > 1
    anchors = rows.groupBy("anchor").agg(shared.alias("shared"), (F.sum(F.col("windows") + window) > per_shard).alias("common"))
    found = stored(rows.join(anchors.where("shared").drop("shared"), "anchor"), "stretches")
    different = found.groupBy("content", "anchor", "windows", "common").agg(F.min(F.struct("doc_id", "part", "start")).alias("at"), F.count("*").alias("copies"))
    wanted = different.groupBy("at.doc_id", "at.part").agg(
        F.collect_list(F.struct(F.col("at.start").alias("start"), "windows", "anchor", "content", "copies", "common")).alias("wanted")
    )

    def bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("wanted").is_valid())
            ids, lists = batch.column("doc_id").to_numpy(), batch.column("wanted")
            for symbols in read(batch.column("text")):
                for k in range(symbols.first, symbols.last):
                    a, b = symbols.bounds[k - symbols.first : k - symbols.first + 2]
                    codes = (symbols.codes[a:b] >> np.uint64(64 - 8 * symbols.kind().itemsize)).astype(symbols.kind)
                    part = lists[k].values
                    part = part.filter(pc.invert(part.field("common")))
                    starts, windows = (part.field(c).to_numpy() for c in ("start", "windows"))
                    cuts = [codes[s : s + n + window - 1].tobytes() for s, n in zip(starts, windows, strict=True)]
                    yield pa.record_batch(
                        [part.field("anchor"), part.field("content"), part.field("windows"), part.field("copies"), pa.array(np.full(len(cuts), ids[k])), pa.array(cuts, pa.binary())],
                        ["anchor", "content", "windows", "copies", "first_doc", "body"],
                    )

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_hash = RunHash()
        for batch in batches:
            batch = batch.filter(batch.column("text").is_valid())
            ids, lists = batch.column("doc_id").to_numpy(), batch.column("wanted")
            for symbols in read(batch.column("text")):
                keys = run_hash.neighbours(run_hash.sums(symbols.codes), window)
                for k in range(symbols.first, symbols.last):
                    part = lists[k].values
                    part = part.filter(part.field("common"))
                    starts, windows = (part.field(c).to_numpy() for c in ("start", "windows"))
                    at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                    place = symbols.bounds[k - symbols.first] + np.repeat(starts, windows) + at
                    content, copies = (np.repeat(part.field(c).to_numpy(), windows) for c in ("content", "copies"))
                    columns = [content, at.astype(np.int32), keys[place].view(np.int64), copies, np.full(len(at), ids[k])]
                    yield pa.record_batch([pa.array(c) for c in columns], ["content", "at", "key", "copies", "first_doc"])

    # An outer join here as at the end, where removals are joined: Spark then shuffles the texts once for both.
    joined = docs.join(wanted, ["doc_id", "part"], "left")
    cut = joined.select("doc_id", "text", "wanted").transform(
        map_texts, bodies, "anchor long, content long, windows int, copies long, first_doc long, body binary"
    )
    size = found.agg(F.sum(F.when(~F.col("common"), F.col("windows") + window)), F.count_if("common")).first()
    shards = shard_count(size[0], per_shard)
    results = cut.withColumn("shard", shard_of("anchor", shards)).groupBy("shard").applyInArrow(compare, f"content long, runs {RUNS}")
    if size[1]:
        text = F.when(F.exists("wanted", lambda w: w["common"]), F.col("text")).alias("text")
        single = joined.select("doc_id", text, "wanted").transform(
            map_texts, single_windows, "content long, at int, key long, copies long, first_doc long"
        )
        first = F.min("first_doc") if across_documents else F.lit(ANYWHERE)
        held = single.groupBy("key").agg(first.alias("first"), F.sum("copies").alias("copies")).where("copies > 1").drop("copies")
        runs = F.collect_list(F.struct("at", F.lit(1).alias("n"), "first")).alias("runs")
        results = results.unionByName(single.select("content", "at", "key").join(held, "key").groupBy("content").agg(runs))
    repeated = found.join(results, "content").withColumn("runs", F.filter("runs", lambda r: r["first"] < F.col("doc_id"))).where(F.size("runs") > 0)
    moved = F.transform("runs", lambda r: F.struct((F.col("start") + r["at"]).alias("at"), r["n"].alias("n")))
    return repeated.select("doc_id", "part", moved.alias("runs")).groupBy("doc_id", "part").agg(F.flatten(F.collect_list("runs")).alias("removed"))


def window_runs(first: np.ndarray, windows: np.ndarray) -> pa.Array:
    """Per stretch, its runs of neighbouring windows with one value of ``first``; ``NOWHERE`` is left out.

    ``first`` holds the windows of all stretches in turn.
    """
    ends = np.cumsum(windows)
    new = np.ones(len(first), bool)
    new[1:] = first[1:] != first[:-1]
    new[ends[:-1]] = True
    begin = np.flatnonzero(new)
    sizes = np.diff(np.append(begin, len(first)))
    some = first[begin] != NOWHERE
    begin, sizes = begin[some], sizes[some]
    at = begin - (ends - windows)[np.searchsorted(ends, begin, "right")]
    columns = [pa.array(at, pa.int32()), pa.array(sizes, pa.int32()), pa.array(first[begin], pa.int64())]
    offsets = np.concatenate([[0], np.searchsorted(begin, ends)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["at", "n", "first"]))


def covered(removed: pa.Scalar, window: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window of the runs in ``removed`` (null: none)."""
    change = np.zeros(size + 1, np.int64)
    if removed.is_valid:
        start, n = (removed.values.field(c).to_numpy().astype(np.int64) for c in ("at", "n"))
        np.add.at(change, np.minimum(start, size), 1)
        np.add.at(change, np.minimum(start + n - 1 + window, size), -1)
    return np.cumsum(change)[:size] > 0
