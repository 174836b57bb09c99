"""Turn a table of raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``, works on every document the stage before it
kept, and returns a DataFrame. ``run`` stores each result and hands it to the next.
An empty table gives an empty result at every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfmark.llm import line_dedup, minhash_dedup, packing, quality_classifier, quality_rules
from shelfmark.llm.queries import tokenizer_file
from shelfmark.session import run_dir, ship_package


# Columns that stages read by name. All others pass through, whatever they are called.
READ = ("doc_id", "text", "lang", "source", "n_chars")


def _with_own_columns(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on ``docs``, returning the columns of ``docs`` even where results have equal names."""
    plain = docs.toDF(*[name if name in READ else f"column_{at}" for at, name in enumerate(docs.columns)])
    return work(plain).select(*plain.columns).toDF(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the classifier, trained on the labels in ``root``, takes for bad.

    Null texts, languages and sources are values of their own. Repeated rows get the same verdict.
    """
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return _with_own_columns(docs, lambda d: quality_classifier.classify_documents(d, labels).where("kept"))


def keep_regular(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are too short, repeat themselves or diverge from their language.

    Null texts go. Repeated rows get the same verdict.
    """
    return _with_own_columns(docs, lambda d: quality_rules.judge_documents(d).where("kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep each line that several documents share in the first of them only.

    Null texts stay null. Rows without an id stay whole, and repeated rows lose the same lines.
    """
    return _with_own_columns(docs, lambda d: line_dedup.drop_shared_lines(d).withColumn("n_chars", F.char_length("text").cast("long")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    A document is an id: repeated rows of one id stay or go together. Null texts and rows without
    an id stay.
    """
    def keep(plain: DataFrame) -> DataFrame:
        return plain.join(minhash_dedup.near_duplicates(plain).where("NOT kept").select("doc_id"), "doc_id", "left_anti")

    return _with_own_columns(docs, keep)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the remaining documents and place them, with their token ids, in training sequences.

    A null text is only its end token. Repeated rows are packed each. Other columns are left out.
    """
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; returns the packed pieces."""
    ship_package(spark)
    folder = run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
