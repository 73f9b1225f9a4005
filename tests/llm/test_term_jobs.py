"""Toxicity scores, ranked search and phrase mining on small tables; all texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from nextoffer.llm.phrases import collocations
from nextoffer.llm.search import ImpactTree, ranked_documents
from nextoffer.llm.toxicity import fit_toxicity_model, toxicity

WORDS = "alpha beta gamma delta river stone cloud maple tiger ocean violet amber été 漢字 x9".split()


def text(random, n, words=WORDS, ends=(" ",)):
    return "".join(f"{w}{e}" for w, e in zip(random.choice(words, n), random.choice(ends, n), strict=True))


def test_pairs_of_terms_decide(spark):
    """An insult is toxic next to a group's name; several insults alone, or the name alone, are not."""
    random = np.random.default_rng(1)
    rows = []
    for k in range(3000):
        insults = random.choice(["dunce", "oaf", "twit"], random.integers(0, 4), replace=False).tolist()
        group = ["martians"] * int(random.integers(0, 2))
        words = [*random.choice(WORDS, 20).tolist(), *insults, *group]
        random.shuffle(words)
        rows.append((k, " ".join(words), int(bool(insults and group)), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = fit_toxicity_model(docs, docs.where("doc_id % 5 != 0"))
    found = toxicity(docs.where("doc_id % 5 = 0"), model, keep=["toxic", "score"]).select("document.toxic", "predicted").collect()
    assert np.mean([r.toxic == r.predicted for r in found]) > 0.98
    weights = dict(zip(model.terms.tolist(), model.weights, strict=True))
    assert len(weights) < 20


def test_toxicity_of_odd_rows(spark):
    random = np.random.default_rng(2)
    rows = [(k, text(random, 30) + " dunce" * (k % 4 == 0), int(k % 4 == 0)) for k in range(400)]
    # A long text with one insult, copies of one clean text, and rows without text, label or id.
    rows += [(1000, text(random, 20_000) + " Dunce!", None), (1001, None, None), (1002, "", 0), (None, "dunce", 1), (1003, "new words", None)]
    rows += [(2000 + k, "copied words of a clean text", 0) for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity(docs, fit_toxicity_model(docs, docs)).select("document.doc_id", "score", "predicted").collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert {i for i, r in found.items() if r.predicted} == {i for i, t, _ in rows if t and "dunce" in t.lower()}
    nothing = fit_toxicity_model(docs, docs.limit(0))
    assert {r.score for r in toxicity(docs, nothing).collect()} == {0.0}
    assert toxicity(docs.limit(0), nothing).count() == 0


def brute_force_ranking(docs, items, top):
    terms = {k: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for k, (_, t) in enumerate(docs)}
    sizes = {k: c.total() for k, c in terms.items()}
    n, length = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    holding = Counter(t for c in terms.values() for t in c)
    wanted = defaultdict(set)
    for item, t in items:
        wanted[item] |= set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").lower()))
    out = set()
    for item, own in wanted.items():
        scores = []
        for k, counts in terms.items():
            m = 50 + 50 * sizes[k] * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in own if t in counts)
            if score > 0:
                scores.append((-score, math.inf if docs[k][0] is None else docs[k][0], k))
        out |= {(item, rank, docs[k][0], -score) for rank, (score, _, k) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("top", [3, 50])
def test_ranking(spark, top):
    random = np.random.default_rng(3)
    names = [f"w{k}" for k in range(300)]
    skewed = [names[int(k)] for k in random.zipf(1.3, 3000) if k < 300]
    docs = [(k * 7 % 1009, text(random, random.integers(1, 60), skewed, [" ", "-", "\n"])) for k in range(700)]
    docs += [(5000 + k, "w3 w9 w200 rare W9") for k in range(80)] + [(6000, None), (6001, ""), (6002, "!?"), (None, "rare w9"), (6003, text(random, 5000, skewed)), (6003, "rare")]
    items = [(k, text(random, 12, skewed)) for k in range(30)] + [(40, "w200 Rare"), (40, "w3"), (41, None), (42, "unknown"), (None, "w5 w5"), (40, "w3")]
    found = ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), top)
    assert {tuple(r) for r in found.collect()} == brute_force_ranking(docs, items, top)
    none = spark.createDataFrame([], "item_id long, text string")
    assert ranked_documents(none.selectExpr("item_id as doc_id", "text"), none).count() == 0
    assert ranked_documents(none.selectExpr("item_id as doc_id", "text"), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_impact_tree():
    random = np.random.default_rng(4)
    for n_rows, n_columns in ((1, 1), (3, 40), (50, 7), (20, 300)):
        grid = random.integers(1, 9, (n_rows, n_columns)) * (random.random((n_rows, n_columns)) < 0.2)
        grid[0, 0] = 1
        rows, columns = np.nonzero(grid)
        tree = ImpactTree(rows, columns, grid[rows, columns], n_rows, n_columns)
        own, weights = np.arange(0, n_rows, 2), random.integers(1, 4, (n_rows + 1) // 2)
        sums = weights @ grid[own]
        best = sorted((-s, k) for k, s in enumerate(sums) if s)[:10]
        at, found = tree.best_columns(own, weights, 10)
        assert list(zip((-found).tolist(), at.tolist(), strict=True)) == best


def brute_force_phrases(docs, least, top):
    counts, words = defaultdict(Counter), Counter()
    for t, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")):
            own = tuple(re.findall(r"[^\x20\x09]+", piece))
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(own[k : k + n] for n in range(1, 6) for k in range(len(own) - n + 1))
    out = set()
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least}
        inside = {(q[k : k + n], a) for q, a in frequent.items() for n in range(2, len(q)) for k in range(len(q) - n + 1)}
        rows = []
        for p, a in frequent.items():
            if len(p) > 1 and (p, a) not in inside:
                score, k = min((1000 * a * words[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, words[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return out


@pytest.mark.parametrize(("least", "top"), [(4, 2000), (30, 5)])
def test_collocations(spark, least, top):
    random = np.random.default_rng(5)
    docs = [(text(random, random.integers(1, 80), ends=[" ", "  ", "\t", ", ", ".", "\n"]), ["a", "b", None, "und"][k % 4]) for k in range(200)]
    docs += [("Rare words stay together", "a")] * 40 + [(None, "a"), ("", "b"), (" . ", "c"), ("one", None), ("again " * 300, "a"), ("\0 \0 \0 \0 \0 \0", "b")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, n int, phrase string")
    assert {tuple(r) for r in collocations(table, least, top).collect()} == brute_force_phrases(docs, least, top)
    assert collocations(table.limit(0)).count() == 0
