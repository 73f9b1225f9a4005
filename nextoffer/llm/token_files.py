"""Token ids of a corpus as Arrow files of equal-length sequences."""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nextoffer.llm.tables import map_texts
from nextoffer.sources.scratch import scratch_folder, stored

ROWS_PER_BATCH = 256
WORDS_AT_ONCE = 5_000
KNOWN_WORDS = 500_000
TEXT_BYTES = 1 << 24  # text that is encoded together


class WordEncoder:
    """Encodes many texts at once, each different word once.

    The tokenizer drops white space and never merges across it, so the ids of
    a text are those of its words in turn. The ids of the first
    ``KNOWN_WORDS`` different words are kept for later texts; frequent words
    are all among them.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.known = pa.array([], pa.string())
        self.known_ids = self.word_ids(self.known)

    def word_ids(self, words: pa.Array) -> pa.ListArray:
        """Ids of every word; words go through the tokenizer in long lists, which costs far less than one by one."""
        ids, counts = [np.empty(0, self.kind)], [np.zeros(1, np.int64)]
        for k in range(0, len(words), WORDS_AT_ONCE):
            part = words.slice(k, WORDS_AT_ONCE).to_pylist()
            encoding = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(encoding.ids, self.kind))
            counts.append(np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(part)))
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))

    def looked_up(self, words: pa.Array) -> pa.ListArray:
        """Ids of different words; only those not met before go through the tokenizer."""
        place = pc.index_in(words, value_set=self.known)
        new = words.filter(place.is_null())
        ids = pa.concat_arrays([self.known_ids, self.word_ids(new)])
        at = place.to_numpy(zero_copy_only=False).copy()
        at[np.isnan(at)] = len(self.known) + np.arange(len(new))
        found = ids.take(pa.array(at.astype(np.int64)))
        room = min(len(new), KNOWN_WORDS - len(self.known))
        if room > 0:
            self.known = pa.concat_arrays([self.known, new.slice(0, room)])
            self.known_ids = pa.concat_arrays([ids.slice(0, len(self.known))])
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in turn, and the place where each text's ids start (and the last one's end)."""
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        found = self.looked_up(words.dictionary).take(words.indices)
        return found.flatten().to_numpy(), found.offsets.to_numpy()[split.offsets.to_numpy()]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker: tasks that run in it one after another share the words it knows."""
    return WordEncoder(path)


class SequenceWriter:
    """Writes a stream of token ids as rows of ``length`` ids with a mask.

    The file is an Arrow IPC file: record batches of fixed-size lists and a
    footer with their places. Mapped into memory, sequence k is a slice of the
    file, without copying. Ids take two bytes if the vocabulary allows it. Only the last row is padded; its mask is false there.
    """

    def __init__(self, sink, length: int, end_id: int, kind: type = np.uint32) -> None:
        self.length, self.end_id, self.kind = length, end_id, kind
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.count = [], 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.count += len(ids)
        if self.count >= self.length * ROWS_PER_BATCH:
            # Only full batches, so that a sequence's batch follows from its number.
            self.flush(self.count // (self.length * ROWS_PER_BATCH) * ROWS_PER_BATCH)

    def flush(self, rows: int, padding: int = 0) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, self.kind)
        used, rest = ids[: rows * self.length - padding], ids[rows * self.length - padding :]
        mask = np.ones(rows * self.length, bool)
        if padding:
            used = np.concatenate([used, np.full(padding, self.end_id, self.kind)])
            mask[-padding:] = False
        for k in range(0, len(used), self.length * ROWS_PER_BATCH):
            part = slice(k, k + self.length * ROWS_PER_BATCH)
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[part]), self.length) for x in (used, mask)]
            self.writer.write_batch(pa.record_batch(columns, schema=self.schema))
        self.waiting, self.count = ([rest.copy()] if len(rest) else []), len(rest)

    def close(self) -> None:
        if self.count:
            rows = -(-self.count // self.length)
            self.flush(rows, rows * self.length - self.count)
        self.writer.close()


class SequenceFile:
    """Random access to a file of ``SequenceWriter``; local files are mapped, not read."""

    def __init__(self, uri: str) -> None:
        store, path = fs.FileSystem.from_uri(uri)
        source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("ids").type.list_size

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``k``."""
        batch = self.reader.get_batch(k // ROWS_PER_BATCH)
        at = (k % ROWS_PER_BATCH) * self.length
        ids, mask = (batch.column(c).flatten()[at : at + self.length] for c in (0, 1))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file's stream."""
        size, parts = self.length * ROWS_PER_BATCH, [np.empty(0, np.uint32)]
        while count:
            ids = self.reader.get_batch(start // size).column(0).flatten().to_numpy()[start % size :][:count]
            parts.append(ids)
            start, count = start + len(ids), count - len(ids)
        return parts[1] if len(parts) == 2 else np.concatenate(parts)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode all texts and write them in ascending ``doc_id`` order under ``folder``.

    Returns the index, one row per document: ``doc_id, file, part, offset,
    n_tokens``; ``part`` orders the files, ``offset`` counts ids from the
    start of the file. ``end_id`` closes every document and counts.

    Every task writes one file under a name of its own and names it in the
    index, so the file of a task that was lost or ran twice is never read.
    Null texts count as empty; repeated rows are written again; null ids come
    first. An empty table gives an empty index.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, at, uri = word_encoder(tokenizer_path), None, 0, ""
        for batch in batches:
            if writer is None:
                uri = f"{folder}/{uuid.uuid4().hex}.arrow"
                store, path = fs.FileSystem.from_uri(uri)
                store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                sink = store.open_output_stream(path)
                writer = SequenceWriter(sink, length, end_id, encoder.kind)
            texts = pc.fill_null(batch.column("text"), "")
            sizes = np.cumsum(pc.binary_length(texts).to_numpy())
            first = 0
            while first < len(texts):
                before = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, before + TEXT_BYTES, "right")))
                part, (ids, bounds) = batch.slice(first, last - first), encoder.encode(texts.slice(first, last - first))
                first = last
                # An end closes every text.
                counts = np.diff(bounds) + 1
                writer.add(np.insert(ids, bounds[1:], end_id))
                offsets = at + np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                at = int(offsets[-1])
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array([uri] * len(counts), pa.string()), pa.array(offsets[:-1]), pa.array(counts, pa.int64())],
                    ["doc_id", "file", "offset", "n_tokens"],
                )
        if writer is not None:
            writer.close()
            sink.close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = stored(ordered.transform(map_texts, write, "doc_id long, file string, offset long, n_tokens long"), "token-index")
    files = index.groupBy("file").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first"), F.sum("n_tokens").alias("file_tokens"))
    # One row per file: few enough for one ordered sum.
    before = Window.orderBy("first", "file_tokens", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    return index.join(starts, "file").select("doc_id", "file", "offset", (F.col("file_start") + F.col("offset")).alias("start"), "n_tokens")


def read_token_files(index: DataFrame) -> DataFrame:
    """Read every document back: ``doc_id, start, n_tokens, ids_crc32``.

    The checksum is the unsigned CRC-32 of the ids as little-endian unsigned
    32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            sums = []
            for uri, offset, count in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "n_tokens")), strict=True):
                if uri != name:
                    name, file = uri, SequenceFile(uri)
                sums.append(zlib.crc32(file.tokens(offset, count).astype("<u4").tobytes()))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return index.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_checksums(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write the corpus as token files in the shared folder and read it back."""
    folder = scratch_folder(docs.sparkSession, "tokens")
    uri = folder if "://" in folder else ("file://" + folder.removeprefix("file:"))
    return read_token_files(write_token_files(docs, tokenizer_path, uri))
