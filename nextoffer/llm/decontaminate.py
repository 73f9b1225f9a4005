"""Documents that contain benchmark items, found by SimHash windows and verified exactly."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.llm.tables import map_texts, shard_count
from nextoffer.llm.words import WordReader, window_hashes

BLOCKS, BLOCK_BITS = 4, 16
STORED_FLIPS, PROBED_FLIPS = 3, 1
# Of two fingerprints this close, one 16-bit block differs in at most four bits.
RADIUS = BLOCKS * (STORED_FLIPS + PROBED_FLIPS + 1) - 1
BENCHMARK_BYTES = 1 << 20
RESULT = "doc_id long, item_id long, start_word long, n_words long, similarity double"


def flips(most: int) -> np.ndarray:
    """All 16-bit masks with up to ``most`` bits set."""
    masks = np.arange(1 << BLOCK_BITS, dtype=np.uint32)
    return masks[np.bitwise_count(masks) <= most]


class BenchmarkIndex:
    """Fingerprints of benchmark items of at least ``shingle_words`` words in a multi-index over 16-bit blocks.

    Items that are shorter all have one length, which is then the shingle's.
    """

    def __init__(self, items: list[tuple[int, str]], shingle_words: int) -> None:
        self.k = shingle_words
        cut = [(item_id, text.encode("utf-8", "replace").lower().split()) for item_id, text in items]
        self.items = [(item_id, words) for item_id, words in cut if words]
        self.bags = [Counter(self.shingles(words)) for _, words in self.items]
        found_in = Counter(s for bag in self.bags for s in bag)
        # Wording that many items share counts for less; wording of no item counts in full.
        self.full = math.log(1 + len(self.items)) or 1.0
        self.weights = {s: math.log(1 + len(self.items) / n) for s, n in found_in.items()}
        self.lengths = np.array([len(words) for _, words in self.items])
        own = [self.window_prints(self.bit_sums(self.shingles(words)), len(words))[0] for _, words in self.items]
        self.prints = np.array(own, np.uint64)
        self.probes = flips(PROBED_FLIPS)
        self.index = []
        for block in range(BLOCKS):
            keys = self.block(self.prints, block)[:, None] ^ flips(STORED_FLIPS)
            order = np.argsort(keys, axis=None, kind="stable")
            self.index.append((keys.ravel()[order], order // keys.shape[1]))

    def shingles(self, words: list[bytes]) -> list[bytes]:
        """Runs of ``k`` words; a shorter text is one shingle."""
        return [b" ".join(words[i : i + self.k]) for i in range(max(1, len(words) - self.k + 1))]

    def bit_sums(self, shingles: list[bytes]) -> np.ndarray:
        """Running sums of the shingles' weights, per bit: positive where it is set."""
        hashes = np.array([xxhash.xxh64_intdigest(s) for s in shingles], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        weights = np.array([[self.weights.get(s, self.full)] for s in shingles])
        return np.concatenate([np.zeros((1, 64)), np.cumsum((2.0 * bits - 1) * weights, axis=0)])

    def window_prints(self, sums: np.ndarray, n: int, starts: np.ndarray | slice = slice(None)) -> np.ndarray:
        """SimHash of windows of ``n`` words: each bit is the side with more weight."""
        width = max(1, n - self.k + 1)
        ahead = sums[width:][starts] - sums[:-width][starts]
        return np.packbits(ahead > 1e-9, axis=1, bitorder="little").view(np.uint64).ravel()

    @staticmethod
    def block(prints: np.ndarray, block: int) -> np.ndarray:
        return ((prints >> np.uint64(BLOCK_BITS * block)) & np.uint64(0xFFFF)).astype(np.uint32)

    def within_radius(self, prints: np.ndarray) -> np.ndarray:
        """Pairs (window, item) that differ in at most ``RADIUS`` bits: none is missed."""
        pairs = [np.empty((0, 2), np.int64)]
        for block, (keys, owners) in enumerate(self.index):
            probes = (self.block(prints, block)[:, None] ^ self.probes).ravel()
            low = np.searchsorted(keys, probes)
            count = np.searchsorted(keys, probes, "right") - low
            window = np.repeat(np.arange(len(probes)) // len(self.probes), count)
            at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            near = np.bitwise_count(prints[window] ^ self.prints[owners[at]]) <= RADIUS
            pairs.append(np.stack([window[near], owners[at][near]], 1))
        every = max(1, len(self.items))
        return np.stack(np.divmod(np.unique(np.concatenate(pairs) @ np.array([every, 1])), every), 1)

    def similarity(self, one: Counter, other: Counter) -> float:
        """Weighted Jaccard similarity of two shingle bags."""
        weight = {s: self.weights.get(s, self.full) for s in one.keys() | other.keys()}
        most = sum(max(one[s], other[s]) * w for s, w in weight.items())
        return sum(min(one[s], other[s]) * w for s, w in weight.items()) / most

    def matches(self, words: list[bytes], hits: np.ndarray, threshold: float) -> dict[int, tuple[float, int, int]]:
        """Best window per item: similarity, first word and length.

        ``hits`` are the words at which a benchmark shingle starts. A shingle of no
        item has full weight, so a window can only reach the threshold if
        that share of its shingles are known ones; no other window is looked up.
        """
        best: dict[int, tuple[float, int, int]] = {}
        shingles = self.shingles(words)
        known = np.zeros(len(shingles) + 1, np.int64)
        known[hits[hits < len(shingles)] + 1] = 1
        known, sums = np.cumsum(known), self.bit_sums(shingles)
        found = []
        for n in np.unique(np.minimum(self.lengths, len(words))):
            width = max(1, n - self.k + 1)
            starts = np.flatnonzero(known[width:] - known[:-width] >= threshold * width)
            if len(starts):
                found.append((starts, np.full(len(starts), n), self.window_prints(sums, n, starts)))
        if not found:
            return best
        starts, sizes, prints = (np.concatenate(x) for x in zip(*found, strict=True))
        pairs = self.within_radius(prints)
        pairs = pairs[np.minimum(self.lengths[pairs[:, 1]], len(words)) == sizes[pairs[:, 0]]]
        for window, item in pairs:
            item_id, start, n = self.items[item][0], int(starts[window]), int(sizes[window])
            likeness = self.similarity(Counter(shingles[start : start + max(1, n - self.k + 1)]), self.bags[item])
            if likeness >= threshold and likeness > best.get(item_id, (0.0, 0, 0))[0]:
                best[item_id] = (likeness, start, n)
        return best

    def known_runs(self, reader: WordReader) -> dict[int, np.ndarray]:
        """Hashes of all item shingles by their number of words."""
        runs: dict[int, list[np.ndarray]] = {}
        texts = pa.array([b" ".join(words).decode("utf-8", "replace") for _, words in self.items], pa.string())
        for piece in reader.pieces(texts):
            for a, b in zip(piece.bounds[:-1], piece.bounds[1:], strict=True):
                size = min(self.k, int(b - a))
                runs.setdefault(size, []).append(window_hashes(piece.hashes[a:b], size))
        return {size: np.unique(np.concatenate(parts)) for size, parts in runs.items()}


def contaminated(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Documents that contain a benchmark item, with the best matching window.

    Returns ``doc_id, item_id, start_word, n_words, similarity``; clean
    documents have no row. Texts are lower-cased (A-Z) and cut at ASCII white
    space. A window has as many words as the item. Its SimHash fingerprint is
    looked up in the items' multi-index, and items within the radius are
    compared by the weighted Jaccard similarity of five-word shingles; shorter
    items are one shingle, and any text that holds it contains them.

    The benchmark is taken in blocks of bounded size and every block is held
    against all documents. Null or blank items and documents match nothing;
    repeated items count once; either table may be empty.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    blocks = shard_count(items.agg(F.sum(F.octet_length("text"))).first()[0], BENCHMARK_BYTES)
    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = against_block(docs, [(r.item_id, r.text) for r in rows], shingle_words, threshold)
        result = found if result is None else result.unionByName(found)
    return result


def against_block(docs: DataFrame, items: list[tuple[int, str]], shingle_words: int, threshold: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(lower=True)
        # A shingle is never longer than the item, so short items are found inside longer texts too.
        by_size: dict[int, list[tuple[int, str]]] = {}
        for item_id, text in shared.value:
            by_size.setdefault(min(shingle_words, len(text.encode("utf-8", "replace").split())), []).append((item_id, text))
        indexes = [BenchmarkIndex(items, size) for size, items in by_size.items() if size]
        indexes = [(index, index.known_runs(reader)) for index in indexes]
        for batch in batches:
            best: dict[tuple, tuple[float, int, int]] = {}
            texts = batch.column("text")
            for piece in reader.pieces(texts) if indexes else ():
                for index, known_runs in indexes:
                    marked = np.zeros(len(piece.hashes) + 1, bool)
                    for size, known in known_runs.items():
                        runs = window_hashes(piece.hashes, size)
                        at = np.searchsorted(known, runs)
                        marked[: len(runs)] |= known[np.minimum(at, len(known) - 1)] == runs
                    counts = np.concatenate([[0], np.cumsum(marked)])
                    for k in np.flatnonzero(counts[piece.bounds[1:]] > counts[piece.bounds[:-1]]):
                        a, b = piece.bounds[k], piece.bounds[k + 1]
                        words = texts[int(piece.first + k)].as_py().encode("utf-8", "replace").lower().split()
                        for item, found in index.matches(words, np.flatnonzero(marked[a:b]), threshold).items():
                            key = int(piece.first + k), item
                            if found[0] > best.get(key, (0.0, 0, 0))[0]:
                                best[key] = found
            rows = [(item, start, size, likeness) for (_, item), (likeness, start, size) in best.items()]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = [pa.int64()] * 3 + [pa.float64()]
            ids = batch.column("doc_id").take(pa.array([row for row, _ in best], pa.int64()))
            yield pa.record_batch([ids, *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["doc_id", "item_id", "start_word", "n_words", "similarity"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).transform(map_texts, search, RESULT)
