"""Ranked search, passages of items and hard negatives against brute force on small tables with odd rows."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import decontamination, hard_negatives, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def _made_texts(seed, count):
    """Made-up texts: few distinct words, so that scores tie and passages repeat."""
    rng = np.random.default_rng(seed)
    words = ["the", "The", "of", "é", "x1", "Мир", "long", "a", "b", "日本", "end"]
    return [" ".join(rng.choice(words, rng.integers(1, 60))) + rng.choice(["", ".", "\n"]) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    made = _made_texts(1, 300)
    return [None, "", " ... ", "the " * 20_000, *made, *made[:40], *["of the end"] * 30]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with extra columns whose names clash with results, and one row without an id."""
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "of the end", None, None)], "doc_id long, text string, score string, n_words int").repartition(5)


@pytest.fixture(scope="module")
def items(spark, texts):
    passages = [" ".join(_terms(texts[k])[3:16]).upper() + "!" for k in range(4, 40)]
    own = [None, "", "??", "end", "of the", "the the the", "nowhere seen", "b of " + " ".join(_terms(texts[5])), *passages]
    return spark.createDataFrame([*enumerate(own), (3, "end")], "item_id long, text string")


def _expected_ranking(rows, items, top):
    found = [(doc_id, Counter(_terms(text))) for doc_id, text in rows if _terms(text)]
    documents, total = len(found), sum(c.total() for _, c in found)
    held_by = Counter(term for _, c in found for term in c)
    result = []
    for item_id, text in items:
        scored = []
        for doc_id, counts in found:
            m, score = 25 + 75 * counts.total() * documents // total, 0
            for term in _terms(text):
                if tf := counts[term]:
                    score += math.floor(1000 * math.log((2 * documents + 2) / (2 * held_by[term] + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return result


def test_ranking_equals_brute_force(docs, items):
    ids, lengths, hashes = [], [], []
    rows = [(r.doc_id, r.text) for r in docs.where("doc_id IS NOT NULL").select("doc_id", "text").collect()]
    found = lexical_search.search_index(lexical_search.build_index(docs), items, top=7)
    asked = [(r.item_id, r.text) for r in items.distinct().collect()]
    assert sorted(map(tuple, found.collect())) == sorted(_expected_ranking(rows, asked, 7))


def test_strata_are_skipped_only_without_loss(monkeypatch):
    """Search of several index rows with small visits, without Spark."""
    monkeypatch.setattr(lexical_search, "FIRST_VISIT", 2)
    rng = np.random.default_rng(4)
    terms = np.sort(rng.integers(0, 1 << 63, 12).astype(np.uint64))
    lengths = rng.integers(1, 40, 400)
    hashes = terms[np.minimum(rng.geometric(0.3, lengths.sum()) - 1, 11)]
    cuts = np.cumsum(lengths)
    rows = [lexical_search.index_row(np.arange(low, low + 100), lengths[low: low + 100], hashes[cuts[low] - lengths[low]: cuts[low + 99]]) for low in range(0, 400, 100)]
    items = [(np.array([0, 3, 7]), np.array([5, 900, 2000])), (np.array([11]), np.array([1]))]
    found = [(np.zeros(0, dtype=np.int64),) * 2] * 2
    for row in rows:
        lexical_search.search_row(row, terms, items, found, 400, int(lengths.sum()), 10)
    for (own, weights), (scores, ids) in zip(items, found):
        expected = []
        for doc, text in enumerate(np.split(hashes, cuts[:-1])):
            m = 25 + 75 * len(text) * 400 // int(lengths.sum())
            tfs = [int((text == terms[t]).sum()) for t in own]
            expected.append((-sum(int(w) * (10**9 * tf // (1000 * tf + 8 * m)) for w, tf in zip(weights, tfs)), doc))
        expected = [pair for pair in sorted(expected) if pair[0] < 0][:10]
        assert list(zip((-scores).tolist(), ids.tolist())) == expected


def _expected_passages(text, items, window):
    words, hit, found = _terms(text), set(), set()
    for item_id, item in items:
        own = _terms(item)
        width = min(window, len(own))
        for start in range(len(own) - width + 1) if own else ():
            for at in range(len(words) - width + 1):
                if words[at: at + width] == own[start: start + width]:
                    hit.update(range(at, at + width))
                    found.add(item_id)
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("at_once", [1 << 18, 60])
def test_passages_equal_brute_force(docs, items, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", at_once)
    asked = [(r.item_id, r.text) for r in items.where("item_id % 4 <> 3").collect()]
    short = docs.where("text IS NULL OR length(text) < 1000")
    found = decontamination.find_passages(short, items.where("item_id % 4 <> 3").limit(12) if at_once == 60 else items.where("item_id % 4 <> 3"))
    if at_once == 60:
        asked = [(r.item_id, r.text) for r in items.where("item_id % 4 <> 3").limit(12).collect()]
    rows = found.join(short.select("doc_id", "text"), "doc_id").collect()
    assert found.count() == short.count() and len(rows) == short.count() - 1
    hits = 0
    for r in rows:
        n_words, hit, own = _expected_passages(r.text, asked, 10)
        assert (r.n_words, r.n_hit, sorted(r["items"])) == (n_words, len(hit), own), r.text
        assert [w for s in r.spans for w in range(s.first, s.first + s.words)] == hit
        hits += bool(hit)
    assert 0 < hits < len(rows)


def test_empty_tables(spark, docs, items):
    no_docs, no_items = docs.limit(0), items.limit(0)
    assert lexical_search.search_index(lexical_search.build_index(no_docs), items).count() == 0
    assert lexical_search.search_index(lexical_search.build_index(docs), no_items).count() == 0
    assert decontamination.find_passages(no_docs, items).count() == 0
    clean = decontamination.find_passages(docs, no_items)
    assert clean.count() == docs.count() and clean.agg(F.sum("n_hit"), F.sum(F.size("items"))).first() == (0, 0)
    assert clean.where("doc_id = 3").first().n_words == 20_000


def _expected_negatives(rows, divisor, positives, negatives):
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    result = []
    for anchor, (label, own) in vectors.items():
        if anchor % divisor:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (other, v) in vectors.items() if i != anchor)
        for score, i, _ in [s for s in scores if s[2] == label][:positives]:
            inside = [(n, j) for n, j, other in scores if other != label and 50 * -score <= 100 * -n <= 95 * -score][:negatives]
            result += [(anchor, i, rank, j, -score, -n) for rank, (n, j) in enumerate(inside, 1)]
    return result


@pytest.mark.parametrize("scale, block, at_once", [(0.2, 4096, 16_384), (0.2, 70, 9), (1e6, 100, 16_384)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale, block, at_once):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(3, 20))
    rows = [(i, int(rng.integers(0, 3)), (scale * (centres[i % 3] + rng.normal(size=20))).tolist()) for i in range(300)]
    rows += [(300 + i, i % 2, rows[7][2]) for i in range(60)]  # many equal vectors
    odd = [(400, None, rows[0][2]), (410, 1, None), (420, 1, [None] * 20), (430, 1, [math.inf] * 20), (440, 1, [math.nan] * 20), (None, 1, rows[0][2]), rows[10], (450, 9, rows[1][2])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit("clash"))
    found = hard_negatives.mine_hard_negatives(table, F.expr("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(_expected_negatives([*rows, odd[-1]], 10, 5, 3))


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
