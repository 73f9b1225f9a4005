"""Removal of repeated byte strings by difference-cover suffix sorting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.llm.passages import ANYWHERE, NO_ID, NOWHERE, byte_symbols, covered, documents, repeated_windows, window_runs
from nextoffer.llm.tables import map_texts

GRAM = 48
# Three names of a text this long fit into one 64-bit number.
SORTED_AT_ONCE = 1_500_000


def names(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Rank of every key from 1, and the number of different keys."""
    unique, rank = np.unique(keys, return_inverse=True)
    return rank + 1, len(unique)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order.

    Suffixes at places that 3 does not divide are the sample. Their first
    three symbols are sorted and named; if names repeat, the sequence of names is
    sorted the same way. The others are sorted by their first symbol and the
    rank of the sampled suffix behind it, and are merged in by the same kind of keys.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: tuple(text[i:])), np.int64)
    symbols, top = names(text)
    x = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = max(top, n) + 3
    if base**3 >= 1 << 63:
        raise ValueError(f"{n} symbols are too many to sort at once")
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([one, two])
    named, different = names((x[sample] * base + x[sample + 1]) * base + x[sample + 2])
    order = np.argsort(named) if different == len(sample) else suffix_order(named)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    by_rank = sample[order]
    rest = np.arange(0, n, 3)
    near = x[rest] * base + rank[rest + 1]
    rest = rest[np.argsort(near, kind="stable")]
    ones, twos = by_rank[by_rank % 3 == 1], by_rank[by_rank % 3 == 2]
    before = np.searchsorted(x[ones] * base + rank[ones + 1], x[rest] * base + rank[rest + 1])
    before += np.searchsorted((x[twos] * base + x[twos + 1]) * base + rank[twos + 2], (x[rest] * base + x[rest + 1]) * base + rank[rest + 2])
    merged = np.insert(by_rank, before, rest)
    return merged[merged < n]


def repeated_in(table: pa.Table, window: int) -> pa.Table:
    """For every stretch, the windows that occur more than once among all stretches of the shard."""
    table = table.take(pa.array(np.argsort(table.column("anchor").to_numpy(), kind="stable")))
    anchors, windows, copies = (table.column(c).to_numpy() for c in ("anchor", "windows", "copies"))
    sizes = windows + window - 1
    text = np.frombuffer(b"".join(table.column("body").to_pylist()), np.uint32)
    ends = np.cumsum(sizes)
    repeated = np.zeros(len(text), bool)
    first = 0
    while first < len(sizes):
        # Stretches with one anchor are sorted together.
        last = int(np.searchsorted(ends, ends[first] - sizes[first] + SORTED_AT_ONCE, "right"))
        if last < len(sizes):
            last = int(np.searchsorted(anchors, anchors[max(first, last - 1)], "left"))
            last = last if last > first else int(np.searchsorted(anchors, anchors[first], "right"))
        a, b = ends[first] - sizes[first], ends[last - 1]
        whole = np.ones(b - a, bool)
        for k in range(1, window):
            whole[ends[first:last] - a - k] = False
        order = suffix_order(text[a:b])
        order = order[whole[order]] + a
        same = np.ones(max(0, len(order) - 1), bool)
        for k in range(window):
            left = np.flatnonzero(same)
            same[left] = text[order[left] + k] == text[order[left + 1] + k]
        repeated[order[:-1][same]] = repeated[order[1:][same]] = True
        first = last
    repeated |= np.repeat(copies > 1, sizes)
    place = np.arange(len(text)) - np.repeat(ends - sizes, sizes)
    first = np.where(repeated, ANYWHERE, NOWHERE)[place < np.repeat(windows, sizes)]
    return pa.table({"content": table.column("content"), "runs": window_runs(first, windows)})


def without_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string found elsewhere too.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` holds the
    remaining bytes. Texts are taken as UTF-8 and never matched across their
    ends; a string may be repeated in the same document and may overlap its
    copy. All strings are judged on the original texts.

    Null texts are empty. Every row is a text of its own, also with a repeated
    id or none. An empty table gives an empty result.
    """
    def compare(group: pa.Table) -> pa.Table:
        return repeated_in(group, length)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("removed"), strict=True):
                data = np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8)
                gone = covered(runs, length, len(data))
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = [pa.int64()] * 3 + [pa.binary()]
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    docs = documents(docs)
    repeated = repeated_windows(docs, byte_symbols, length, min(GRAM, length), False, compare, SORTED_AT_ONCE)
    cleaned = docs.join(repeated, ["doc_id", "part"], "left").select("doc_id", "text", "removed").transform(
        map_texts, remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
