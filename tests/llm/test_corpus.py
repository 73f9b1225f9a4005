"""Corpus operators against brute-force versions on small tables; all texts are made up for the tests."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from nextoffer.llm.automata import earliest_in, without_earlier_passages
from nextoffer.llm.decontaminate import BenchmarkIndex, contaminated
from nextoffer.llm.language import fit_language_model, identify
from nextoffer.llm.mixing import mix
from nextoffer.llm.passages import byte_symbols, documents, repeated_windows, word_symbols
from nextoffer.llm.simhash import fingerprint, near_pairs, simhash_groups
from nextoffer.llm.suffix_sort import repeated_in, suffix_order, without_repeated_strings
from nextoffer.llm.token_files import SequenceFile, token_checksums, write_token_files
from nextoffer.llm.urls import declared_links, judge_urls
from nextoffer.llm.vectors import vector_links
from nextoffer.operators.graph import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, print string, score double"
WORDS = "alpha beta gamma delta river stone cloud maple tiger ocean violet amber".split()
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def phrase(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n).tolist())


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty, blank, one-word and long texts, copies, near copies and shared passages."""
    shared = phrase(1, 60)
    texts = [None, "", " \t\n", "one", "Two Words", shared, shared, shared + " end", phrase(2, 30) + " " + shared, "ab" * 400,
             "ab" * 150 + phrase(3, 20), phrase(4, 3000), phrase(4, 3000), "é漢字 " * 90, phrase(5, 13), phrase(5, 13) + " x"]
    rows = [(k * 3, t, None, [None, "a", "b"][k % 3], "x", None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(odd_docs):
    return {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}


def by_id(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def smallest_reachable(ids, linked):
    component = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if linked(i, j) and component[j] < component[i]:
                    component[i], changed = component[j], True
    return component


def test_components(spark):
    pairs = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (200, 39), (200, 39)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in [*range(1, 41), 200]}, **{k: 100 for k in range(100, 140)}}


def test_suffix_order():
    for n in (0, 1, 2, 3, 4, 5, 8, 60):
        for letters in (1, 2, 50):
            text = np.random.default_rng(n).integers(0, letters, n)
            assert suffix_order(text).tolist() == sorted(range(n), key=lambda i: tuple(text[i:]))


@pytest.mark.parametrize("length", [200, 20])
def test_repeated_strings(odd_docs, texts, length):
    seen = Counter(t[k : k + length] for t in texts.values() for k in range(len(t) - length + 1))
    for doc_id, (n, removed, spans, kept) in by_id(without_repeated_strings(odd_docs, length), "n_bytes", "n_removed", "n_spans", "kept").items():
        text = texts[doc_id]
        gone = np.zeros(len(text) + 2, int)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k + 1 : k + 1 + length] = 1
        assert (n, removed, spans) == (len(text), gone.sum(), (np.diff(gone) == 1).sum())
        assert bytes(kept) == bytes(b for b, g in zip(text, gone[1:], strict=False) if not g)


def test_earlier_passages(odd_docs, texts):
    words = {i: t.split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    for doc_id, (n, removed, kept) in by_id(without_earlier_passages(odd_docs), "n_words", "n_removed", "kept").items():
        own = words[doc_id]
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < doc_id for j in range(13)}
        assert (n, removed) == (len(own), len(gone))
        assert kept.encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)


@pytest.mark.parametrize(("read", "window", "gram", "across", "compare"), [(byte_symbols, 200, 48, False, repeated_in), (word_symbols, 13, 5, True, earliest_in)])
def test_common_lines_are_spread(spark, read, window, gram, across, compare):
    """A line that many different texts share never brings all of them to one task, and the result stays the same."""
    line, passage = phrase(7, 30), phrase(8, 40)
    texts = [f"{phrase(1000 + k, 40)} {line} {passage if k % 9 == 0 else phrase(2000 + k, 40)}" for k in range(120)]
    docs = documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))

    def bounded(most):
        def checked(group):
            sizes = Counter()
            for anchor, n in zip(group.column("anchor").to_pylist(), group.column("windows").to_pylist(), strict=True):
                sizes[anchor] += n + window - 1
            assert max(sizes.values(), default=0) <= most
            return compare(group, window)

        rows = repeated_windows(docs, read, window, gram, across, checked, most).collect()
        return {(r.doc_id, run.at + k) for r in rows for run in r.removed for k in range(run.n)}

    found = bounded(40 * window)
    assert found and found == bounded(1_000_000)


def test_passages_of_rows_with_one_id_or_none(spark):
    """Different texts with one id stay apart; copies without an id are found like all others."""
    passage = phrase(30, 60)
    rows = [(None, passage), (1, phrase(31, 50)), (1, "short"), (2, passage + " end"), (2, phrase(32, 70)), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.n_words, r.n_removed) for r in without_earlier_passages(docs).collect())
    assert found == Counter([(None, 60, 0), (1, 50, 0), (1, 1, 0), (2, 61, 60), (2, 70, 0), (None, 1, 0)])
    size = len(passage)
    found = {(r.doc_id, r.n_bytes, r.n_removed) for r in without_repeated_strings(docs).collect()}
    assert {(None, size, size), (2, size + 4, size)} <= found and sum(r[2] for r in found) == 2 * size


def test_words_that_differ_in_half_their_hash(spark):
    """The hashes of these two made-up words share 32 bits; a passage with one is none with the other."""
    docs = spark.createDataFrame([(k, f"{phrase(33, 20)} {w} {phrase(34, 12)}") for k, w in enumerate(["n216579", "n257316"])], "doc_id long, text string")
    assert by_id(without_earlier_passages(docs), "n_words", "n_removed") == {0: (33, 0), 1: (33, 20)}


def test_short_items_inside_long_texts(spark):
    items = [(1, "zebra quartz"), (2, "Alpha beta gamma delta"), (3, "one")]
    docs = [(1, f"{phrase(35, 30)} Zebra  quartz {phrase(36, 30)}"), (2, "so alpha beta gamma delta ends"), (3, "zebra and quartz"), (4, "there was one")]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start_word, r.n_words) for r in found.collect()} == {(1, 1, 30, 2), (2, 2, 1, 4), (4, 3, 2, 1)}


def test_near_copies(odd_docs, texts):
    prints = {i: fingerprint(t.decode(), 3) % (1 << 64) for i, t in texts.items()}
    expected = smallest_reachable(list(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    assert by_id(simhash_groups(odd_docs), "component_id") == {i: (c,) for i, c in expected.items()}


def test_trie_join_finds_all_pairs():
    random = np.random.default_rng(5)
    base = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = np.concatenate([base, base ^ np.uint64(1), base ^ np.uint64(1 << 63), base ^ np.uint64(0b1110000)])
    prints = np.unique(near)
    i, j = near_pairs(prints, (0, len(prints)), (0, len(prints)), 0, 0, 2)
    bits = np.bitwise_count(prints[:, None] ^ prints)
    assert {tuple(sorted(p)) for p in zip(i.tolist(), j.tolist(), strict=True)} == {(a, b) for a, b in np.argwhere(bits <= 2).tolist() if a < b}


def test_token_files(spark, odd_docs, texts, tmp_path):
    tokenizer, start, expected = Tokenizer.from_file(TOKENIZER), 0, {}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i].decode(), add_special_tokens=False).ids, 1]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert by_id(token_checksums(odd_docs, TOKENIZER), "start", "n_tokens", "ids_crc32") == expected
    index = write_token_files(odd_docs, TOKENIZER, tmp_path.as_uri(), length=16).collect()
    sizes = Counter()
    for r in index:
        sizes[r.file] += r.n_tokens
    for uri, size in sizes.items():
        file = SequenceFile(uri)
        last, mask = file.sequence((size - 1) // 16)
        assert len(last) == 16 and mask.sum() == (size - 1) % 16 + 1


def test_mix(spark):
    rows = [(k, "w " * (1 + k % 50), ["a", "b", "c", None][min(3, k % 7)]) for k in range(4000)] + [(9999, None, "empty")]
    mixed = mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), keep=["source"]).toPandas()
    assert len(mixed) == len(rows) and (mixed.taken <= 2 * mixed["size"]).all()
    by_source = mixed.fillna({"source": "~"}).groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    total = by_source["size"].sum() * 1.5
    assert math.isclose(by_source.target.sum(), total)
    weights, open_sources, left = {"a": 5, "b": 2, "c": 1, "empty": 5, "~": 2}, set(by_source.index), total
    expected = {}
    while True:
        share = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * by_source["size"][s]}
        if not full:
            break
        for s in full:
            expected[s] = 2.0 * by_source["size"][s]
            left -= expected[s]
        open_sources -= full
    assert by_source.target.to_dict() == pytest.approx({**expected, **share})
    assert (abs(by_source.taken - by_source.target) <= 60).all()


def test_benchmark_leaks(spark):
    items = [(k, phrase(50 + k, 20 + k)) for k in range(8)] + [(90, None), (91, " "), (92, "short item"), (92, "short item")]
    docs = [(k, phrase(80 + k, 40) + " " + items[k][1].upper() + " " + phrase(90 + k, 40)) for k in range(8)]
    docs += [(20, phrase(99, 500)), (21, None), (22, ""), (23, "Short\nitem"), (24, items[3][1].replace(" ", "  ") + " more")]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(8)} | {(23, 92), (24, 3)}
    assert all(r.start_word == 40 and r.n_words == 20 + r.doc_id and r.similarity == 1 for r in found if r.doc_id < 8)


def test_edited_items_are_within_the_radius():
    """Copies of made-up items with a few words changed reach the exact comparison if they are similar enough."""
    index, random = BenchmarkIndex([(k, " ".join(f"w{k}-{j}" for j in range(40))) for k in range(50)], 5), np.random.default_rng(3)
    similar, near = 0, 0
    for turn in range(2000):
        item = turn % 50
        words = list(index.items[item][1])
        for at in random.choice([0, 1, 2, 38, 39], 2, replace=False):
            words[at] = b"changed%d" % turn
        shingles = index.shingles(words)
        if index.similarity(Counter(shingles), index.bags[item]) >= 0.8:
            similar += 1
            near += [0, item] in index.within_radius(index.window_prints(index.bit_sums(shingles), 40)).tolist()
    assert similar > 500 and near >= 0.999 * similar


def test_languages(spark):
    random = np.random.default_rng(0)
    letters = {"xx": "abcde", "yy": "edfgh", "zz": "ñçabé"}
    rows = [(k, lang, " ".join("".join(random.choice(list(letters[lang]), 5)) for _ in range(30))) for k in range(300) for lang in letters]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "xx", ""), (902, None, "12 34 !")], "doc_id long, lang string, text string")
    model = fit_language_model(docs.where("doc_id % 4 != 2"))
    found = identify(docs.where("doc_id % 4 = 2 or doc_id >= 900"), model, keep=["doc_id", "lang"]).select("document.*", "lang_pred", "score").collect()
    right = [r.lang == r.lang_pred for r in found if r.doc_id < 900]
    assert np.mean(right) > 0.97 and all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    assert identify(docs, fit_language_model(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_urls(spark):
    rules = [("allow", "org", "/"), ("block", "bad.org", "/x"), ("block", "com", "/de/")]
    urls = ["http://a.BAD.org/x1?q", "https://good.org", "no scheme", None, "ftp://shop.com/de/#t", "http://alias.net/p", "http://far.net", "https://fine.org/x", "http://lone.net/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame([(urls[5], urls[0]), (urls[6], urls[5]), (urls[7], urls[0]), (None, urls[8])], "source string, target string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, links, rules).collect()}
    assert found == {
        0: ("a.bad.org", "/x1", "bad.org/x", "block"), 1: ("good.org", "", None, "allow"), 2: ("", "", None, "allow"), 3: ("", "", None, "allow"),
        4: ("shop.com", "/de/", "com/de/", "block"), 5: ("alias.net", "/p", None, "block"), 6: ("far.net", "", None, "block"),
        7: ("fine.org", "/x", "org/", "allow"), 8: ("lone.net", "/x", None, "allow"),
    }
    html = """<link href='http://c.net/1' rel="canonical"><meta http-equiv="refresh" content="0; url=http://d.net/2">"""
    links = declared_links(spark.createDataFrame([("http://c.net/0", html), (None, html), ("http://e.net", None)], "url string, html string"))
    assert {r.target for r in links.collect()} == {"http://c.net/1", "http://d.net/2"}


def test_vectors(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 32))
    rows = [(k, (centres[k % 40] + random.normal(size=32) * 0.08).tolist(), k % 3) for k in range(400)]
    rows += [(500 + k, centres[0].tolist(), 0) for k in range(50)] + [(600, None, 0), (601, [0.0] * 32, 0), (602, [None, *[1.0] * 31], 0), (603, [float("nan")] * 32, 0), (604, centres[0].tolist(), None), (605, [], 1)]
    found = {r.vec_id: r for r in vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 600}

    def linked(i, j):
        return i != j and sound[i][1] == sound[j][1] and sound[i][0] @ sound[j][0] >= 0.98

    expected = {i: sum(linked(i, j) for j in sound) for i in sound}
    assert sum(found[i].n_links for i in sound) >= 0.95 * sum(expected.values()) > 0
    assert all(found[i].n_links <= expected[i] for i in sound)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(600, 606))
