"""Held-out accuracy of the trained models, and vector links against brute force."""

import glob
import os
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np

import corpus_pipeline
from shelfmark.llm import context_mixing, embedding_dedup, quality_classifier
from shelfmark.llm import queries
from shelfmark.session import shared_dir
from tests.test_plans import plan_text


def test_classifier_on_held_out_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_classifier.classify_documents(docs, labels.where("doc_id % 2 = 0"))
    rows = scored.join(labels.where("doc_id % 2 = 1"), "doc_id").select("kept", "quality").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.95


def test_classifier_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame([(1, None, None, None), (None, "text", "en", "a")], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.kept for r in quality_classifier.classify_documents(docs, labels).collect()] == [True, True]


def test_language_model_beats_word_frequencies_on_held_out_text(spark, data_dir):
    rows = queries.language_model_scores(spark, os.path.join(data_dir, "sf0.01")).where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_language_model_keeps_many_contexts_apart(spark, data_dir):
    """Half a million tokens have millions of contexts and bits; mixing up their counts costs most of the gain."""
    rows = queries.language_model_scores(spark, os.path.join(data_dir, "sf0.01")).where("held_out").collect()
    assert sum(r.score for r in rows) > 0.9 * sum(r.base_score for r in rows)


def test_language_model_shuffles_its_runs_once_and_stores_no_copy(spark, data_dir):
    scored = queries.language_model_scores(spark, os.path.join(data_dir, "sf0.001"))
    assert scored.collect()
    assert "ReusedExchange" in plan_text(scored)
    assert not glob.glob(f"{shared_dir(spark)}/shelfmark-runs/language-model*")


def test_language_model_spreads_its_runs_by_the_size_of_the_text(spark, data_dir, monkeypatch):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    text = sum(len((r.text or "").encode()) for r in docs.select("text").collect())
    monkeypatch.setattr(context_mixing, "RUN_BYTES", text // 3)
    assert "REPARTITION_BY_NUM" in plan_text(context_mixing.score_documents(docs))


def test_context_counts():
    """Own counts and what the others counted add up to the counts of all parts, at every depth."""
    rng = np.random.default_rng(4)
    parts = [Counter(zip(rng.integers(low, low + 40, 3000).tolist(), rng.integers(0, 4096, 3000).tolist())) for low in (0, 20, 500)]
    listed = [sorted(part) for part in parts]
    keys = [np.array([c << 12 | code for c, code in own], dtype=np.uint64) for own in listed]
    counts = [np.array([part[x] for x in own]) for part, own in zip(parts, listed)]
    answers = context_mixing.counts_of_others(keys, counts, 12)
    for own, own_keys, own_counts, answer in zip(listed, keys, counts, answers):
        for depth, found in enumerate(context_mixing.all_counts(own_keys, own_counts, answer)):
            expected = Counter()
            for part in parts:
                for (context, code), n in part.items():
                    expected[context, code >> (12 - depth)] += n
            assert found.tolist() == [expected[context, code >> (12 - depth)] for context, code in own]
    assert sum(map(len, answers[2])) == len({c for c, _ in listed[2]})  # nothing but zeros per context that no other part has


def test_language_model_counts_equal_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r.text or "")), None] for r in docs}
    learned = Counter(t for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for t in own)
    for r in queries.language_model_scores(spark, root).collect():
        own = tokens[r.doc_id]
        base = sum(np.log10((learned[t] + 0.5) / (learned.total() + 0.5 * (len(learned) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(learned[t] > 0 for t in own), learned.total())
        assert abs(r.base_score - base) < 1e-6 * abs(base)


def test_vector_links(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 24))
    vectors = [(c + rng.standard_normal(24) * s).tolist() for c in centres for s in (0, 0.1, 0.2, 0.3, 0.35)]
    vectors += [vectors[0], [0.0] * 24, None, [], [None] * 24, [float("nan")] * 24, (np.array(vectors[5]) * 3).tolist()]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.link_vectors(frame, miss=1e-6).collect()}
    usable = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([vectors[i] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    expected = {i: SimpleNamespace(n=0, c=i) for i in range(len(vectors))}
    for k, i in enumerate(usable):
        expected[i].n = near[k].sum() - 1
    for _ in usable:
        for k, i in enumerate(usable):
            expected[i].c = min(expected[usable[j]].c for j in np.flatnonzero(near[k]))
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {i: (e.n, e.c, e.c == i) for i, e in expected.items()}
    assert embedding_dedup.link_vectors(frame.limit(0)).count() == 0


def test_pipeline_keeps_columns_and_packs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, root)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count() + 1
    assert corpus_pipeline.run(spark, root).count() > 0


def test_pipeline_output_holds_the_token_ids(spark, data_dir):
    rows = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert rows and all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)


def test_buckets_of_keys_follow_the_text():
    """A bucket holds the keys of 4 to 8 MB of text, however few partitions the text comes in."""
    for text in (1 << 28, 1 << 30, 6 << 30, 1 << 40):
        buckets = 1 << context_mixing.key_bits(text)[0]
        assert 4 << 20 <= text / buckets <= 8 << 20
