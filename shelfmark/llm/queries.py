"""The corpus operators as queries over a folder of tables, each ``f(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm import (byte_bpe, context_mixing, decontamination, embedding_dedup, lexical_search, line_dedup, minhash_dedup, packing, quality_classifier, quality_rules,
                           token_counts, token_files)
from shelfmark.session import run_dir, ship_package


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines it shares with earlier documents dropped: counts and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(_table(spark, root, "documents"))
    return kept.selectExpr("doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256")


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document under the 32k piece vocabulary."""
    return token_counts.count_tokens(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def byte_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text they decode to."""
    return encoding_digests(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """SHA-256 of each document's decimal ids, joined by a space, and of the bytes they decode to."""
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks_path), ranks_path)
    return decoded.selectExpr("doc_id", "n_tokens", "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
                              "sha2(decoded, 256) AS decoded_sha256")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_stream(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files in id order, and return what the files hold of each."""
    folder = run_dir(spark, "tokens")
    parts = token_files.write_token_files(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.read_token_files(spark, folder, parts)


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality measures and whether the rules keep it."""
    judged = quality_rules.judge_documents(_table(spark, root, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "class_distance", "word_distance")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their four-word shingles."""
    return minhash_dedup.near_duplicates(_table(spark, root, "documents"), shingle_words=4)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under a model learned from the documents not held out."""
    return context_mixing.score_documents(_table(spark, root, "documents"))


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near duplicates and the group it belongs to."""
    return embedding_dedup.link_vectors(_table(spark, root, "embeddings"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being good, and whether the classifier keeps it."""
    scored = quality_classifier.classify_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return scored.select("doc_id", "quality_probability", "kept")


def lexical_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their shared terms."""
    folder = run_dir(spark, "lexical-index")
    lexical_search.build_index(_table(spark, root, "documents")).write.parquet(folder)
    index = spark.read.schema(lexical_search.INDEX_SCHEMA).parquet(folder)
    return lexical_search.search_index(index, _table(spark, root, "benchmark"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie within passages of benchmark items, and of which items."""
    found = decontamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.selectExpr("doc_id", "n_words", "n_hit", "CAST(size(items) AS long) AS n_items",
                            "sha2(array_join(array_sort(CAST(items AS array<string>)), ','), 256) AS items_sha256", "n_hit > 0 AS contaminated")
