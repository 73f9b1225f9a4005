"""Removal of word passages that earlier documents hold, by suffix automata."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextoffer.llm.passages import NO_ID, NOWHERE, covered, documents, repeated_windows, window_runs, word_symbols
from nextoffer.llm.tables import map_texts

GRAM = 5
WORDS_PER_SHARD = 200_000


class SuffixAutomaton:
    """All substrings of a set of word sequences, each with the smallest document id that holds it."""

    def __init__(self) -> None:
        self.following: list[dict[int, int]] = [{}]
        self.link, self.length, self.document = [-1], [0], [NOWHERE]

    def state(self, length: int, following: dict[int, int], link: int, document: int) -> int:
        self.following.append(following)
        self.length.append(length)
        self.link.append(link)
        self.document.append(document)
        return len(self.length) - 1

    def clone(self, before: int, word: int, old: int) -> int:
        """Split the shorter substrings off a state."""
        new = self.state(self.length[before] + 1, self.following[old].copy(), self.link[old], self.document[old])
        self.link[old] = new
        while before >= 0 and self.following[before].get(word) == old:
            self.following[before][word] = new
            before = self.link[before]
        return new

    def add(self, words: list[int], document: int) -> None:
        following, length, link = self.following, self.length, self.link
        last = 0
        for word in words:
            old = following[last].get(word)
            if old is not None:
                last = old if length[old] == length[last] + 1 else self.clone(last, word, old)
            else:
                new = self.state(length[last] + 1, {}, 0, document)
                while last >= 0 and word not in following[last]:
                    following[last][word] = new
                    last = link[last]
                if last >= 0:
                    old = following[last][word]
                    link[new] = old if length[old] == length[last] + 1 else self.clone(last, word, old)
                last = new
            self.document[last] = min(self.document[last], document)

    def spread(self) -> None:
        """A substring is also held by every document that holds a longer one ending with it."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            shorter = self.link[state]
            self.document[shorter] = min(self.document[shorter], self.document[state])

    def earliest(self, words: list[int], window: int) -> list[int]:
        """Matching statistics of a sequence: per full window, the smallest document id that holds it."""
        state, matched, found = 0, 0, []
        for k, word in enumerate(words):
            while state and word not in self.following[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.following[state]:
                state, matched = self.following[state][word], matched + 1
            while self.length[self.link[state]] >= window:
                state = self.link[state]
                matched = self.length[state]
            if k + 1 >= window:
                found.append(self.document[state] if matched >= window else NOWHERE)
        return found


def earliest_in(table: pa.Table, window: int) -> pa.Table:
    """Build the automaton of a shard's stretches and stream the stretches through it."""
    automaton = SuffixAutomaton()
    words = [np.frombuffer(body, np.uint64).tolist() for body in table.column("body").to_pylist()]
    for sequence, document in zip(words, table.column("first_doc").to_pylist(), strict=True):
        automaton.add(sequence, document)
    automaton.spread()
    first = np.array([document for sequence in words for document in automaton.earliest(sequence, window)], np.int64)
    return pa.table({"content": table.column("content"), "runs": window_runs(first, table.column("windows").to_numpy())})


def without_earlier_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which a document with a smaller id also has.

    Returns ``doc_id, n_words, n_removed, kept``; ``kept`` is the remaining
    words joined by single spaces. Words are cut at ASCII white space and
    compared as they are. All runs are judged on the original texts.

    Null texts have no words. Rows that repeat an id are one document and
    remove nothing from each other; so are rows without an id, which come
    before all others. An empty table gives an empty result.
    """
    def compare(group: pa.Table) -> pa.Table:
        return earliest_in(group, window)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text"), batch.column("removed"), strict=True):
                words = text.as_py().encode("utf-8", "replace").split()
                gone = covered(runs, window, len(words))
                kept = [words[k] for k in np.flatnonzero(~gone)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
            columns = list(zip(*rows, strict=True)) or [()] * 3
            types = [pa.int64(), pa.int64(), pa.string()]
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["doc_id", "n_words", "n_removed", "kept"])

    docs = documents(docs)
    repeated = repeated_windows(docs, word_symbols, window, min(GRAM, window), True, compare, WORDS_PER_SHARD)
    cleaned = docs.join(repeated, ["doc_id", "part"], "left").select("doc_id", "text", "removed").transform(
        map_texts, remove, "doc_id long, n_words long, n_removed long, kept string"
    )
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
