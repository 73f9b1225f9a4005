"""Words of many texts at once, as arrays: places, hashes and hashes of word runs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
# All of ASCII but digits and letters.
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())
PIECE_BYTES = 1 << 18  # small enough for a processor's cache
BASE = 0x9E3779B97F4A7C15
U64 = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base % (1 << 64), U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class RunHash:
    """Hashes of slices of a symbol sequence, each from two running sums."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, U64)

    def sums(self, symbols: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(symbols):
            n = max(len(symbols), PIECE_BYTES)
            self.up, self.down = powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n)
        return np.concatenate([np.zeros(1, U64), np.cumsum(symbols * self.up[: len(symbols)])])

    def slices(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.down[starts])

    def neighbours(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hash of every run of ``length`` neighbouring symbols."""
        n = max(0, len(sums) - length)
        return mixed((sums[length:] - sums[:n]) * self.down[:n])


@dataclass
class Piece:
    """Whole texts ``first`` to ``last`` of a batch and their words.

    ``starts`` and ``ends`` are byte places in ``data``; ``bounds[k]`` is the
    number of words before text k of the piece; ``hashes`` has one hash a word.
    """

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


class WordReader:
    """Cuts texts into words at ``separators`` (ASCII white space), some ``piece_bytes`` at a time."""

    def __init__(self, lower: bool, piece_bytes: int = PIECE_BYTES, separators: bytes = SPACES) -> None:
        self.piece_bytes = piece_bytes
        self.space = np.zeros(256, bool)
        self.space[list(separators)] = True
        fold = np.arange(256)
        if lower:
            fold[65:91] += 32
        self.fold = fold.astype(np.uint8)
        self.codes = mixed(np.arange(1, 257, dtype=U64))[self.fold]
        self.run_hash = RunHash()

    def pieces(self, texts: pa.Array) -> Iterator[Piece]:
        for first, last, data, offsets in byte_pieces(texts, self.piece_bytes):
            letter = np.concatenate([[False], ~self.space[data], [False]])
            starts = letter[1:-1] & ~letter[:-2]
            ends = letter[1:-1] & ~letter[2:]
            inner = offsets[(offsets > 0) & (offsets < len(data))]
            starts[inner] |= letter[1:-1][inner]
            ends[inner - 1] |= letter[1:-1][inner - 1]
            starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
            sums = self.run_hash.sums(self.codes[data])
            yield Piece(first, last, data, starts, ends, np.searchsorted(starts, offsets), self.run_hash.slices(sums, starts, ends))


def term_reader() -> WordReader:
    """Reads runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return WordReader(lower=True, separators=NOT_ALPHANUMERIC)


def byte_pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts near ``piece_bytes`` long: first, last, bytes, text offsets. Nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + piece_bytes, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbours."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, U64)
    total = hashes[:n].copy()
    for k in range(1, length):
        total = total * U64(BASE) + hashes[k : k + n]
    return mixed(total)


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings at the given places of UTF-8 ``data``."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places])).cast(pa.string())
