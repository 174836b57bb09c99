"""Odd column names, rows and addresses: operators and pipeline stages keep what is not theirs."""

import os

import pytest

import corpus_pipeline
from shelfmark.llm import line_dedup, quality_classifier, quality_rules, token_files

TEXT = " ".join(f"word{k}" for k in range(70))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `meta.url` string, Kept string, N_Lines string, `c1` string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: nulls everywhere, a row without an id and a repeated row."""
    rows = [(1, f"{TEXT}\nA line that two share", "en", "s", 1, "u1", "own", "n", "c"), (2, f"Other {TEXT[::-1]}\na line that two SHARE ", None, None, None, None, None, None, None),
            (3, None, "en", "s", 0, "u3", "own", "n", "c"), (None, "no id", "en", "s", 5, "u4", "own", "n", "c")]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


@pytest.mark.parametrize("work, results", [
    (line_dedup.drop_shared_lines, {"n_lines", "n_dropped"}), (quality_rules.judge_documents, set(quality_rules.MADE)),
    (lambda d: quality_classifier.classify_documents(d, d.sparkSession.createDataFrame([], "doc_id long, quality int")), {"quality_probability", "kept"})])
def test_columns_pass_through_unless_a_result_has_their_name(docs, work, results):
    found = work(docs)
    assert found.columns == [c for c in docs.columns if c.lower() not in results] + [c for c in found.columns if c in results]
    rows = found.select("doc_id", "`meta.url`", "c1", *sorted(results)).collect()
    assert sorted((r[0] or 0, r[1] or "", r[2] or "") for r in rows) == [(0, "u4", "c"), (1, "u1", "c"), (1, "u1", "c"), (2, "", ""), (3, "u3", "c")]


@pytest.mark.parametrize("number", range(4))
def test_stages_return_the_columns_of_their_input(spark, docs, data_dir, number):
    stage, root = corpus_pipeline.STAGES[number][1], os.path.join(data_dir, "sf0.001")
    found = stage(spark, docs, root)
    assert found.schema.names == docs.schema.names
    rows = found.collect()
    assert all(r["Kept"] in ("own", None) and r["N_Lines"] in ("n", None) for r in rows)
    assert [r.doc_id for r in rows].count(1) in (0, 2)
    assert stage(spark, docs.limit(0), root).count() == 0


def test_last_stage_packs_every_row(spark, docs, data_dir):
    name, pack = corpus_pipeline.STAGES[4]
    assert pack(spark, docs, data_dir).where("piece = 0").count() == docs.count()
    assert pack(spark, docs.limit(0), data_dir).count() == 0


def test_views_that_teach_each_other_stay_right(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    few, rest = labels.where("doc_id % 3 = 0"), labels.where("doc_id % 3 > 0")

    def right(rounds):
        scored = quality_classifier.classify_documents(docs, few, rounds=rounds)
        return scored.join(rest, "doc_id").where("kept = (quality = 1)").count() / rest.count()

    alone, taught = right(0), right(2)
    assert taught > 0.95 and taught >= alone - 0.01, (alone, taught)


def test_a_view_learns_from_what_the_other_is_sure_about(spark):
    """Made-up documents whose source tells the quality; labels exist for few, and words of new topics only without labels."""
    rows = [(i, f"{'fine' if i % 2 else 'poor'}{0 if i < 120 else 1 + i % 3} " * 20 + f"filler{i % 7} " * 30, "en", "good" if i % 2 else "bad") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    text = {rounds: quality_classifier.train(docs, labels, rounds=rounds, confident=0.9) for rounds in (0, 2)}
    assert all(loss < 0.2 for model in text.values() for loss in model.losses())
    assert text[2].losses() <= [loss + 1e-9 for loss in text[0].losses()]


def test_addresses_of_token_files(spark):
    """A path without a scheme lies where Spark would look for it, and unknown stores are refused."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        assert token_files.shared_path(spark, "/user/tokens") == "file:/user/tokens"
        conf.set("fs.defaultFS", "viewfs://shared/")
        conf.set("fs.viewfs.mounttable.shared.link./user", "file:///tmp")
        assert token_files.shared_path(spark, "/user/tokens") == "viewfs://shared/user/tokens"
    finally:
        conf.set("fs.defaultFS", before)
    assert token_files.resolve("file:/user/tokens")[1] == token_files.resolve("file:///user/tokens")[1] == "/user/tokens"
    store, path = token_files.resolve("s3a://bucket/tokens?region=eu-west-1")
    assert (store.type_name, path) == ("s3", "bucket/tokens")
    for address in ("dbfs:/tokens", "/tokens", "tokens"):
        with pytest.raises(ValueError):
            token_files.resolve(address)
