"""Judge documents by how far their letters and words diverge from their language.

A language's reference is the mean document of the corpus in that language: its
shares of character classes and of words, words being held in hashed buckets. The
fullest buckets are the language's common words. A document is compared with its
reference by the Jensen-Shannon distance of both histograms, once it is long enough
for the comparison to mean something.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from shelfmark.llm.columns import NumberedColumns
from shelfmark.llm.textarrays import WHITE, mix, slices, windows, words_of

BUCKETS = 4096
SYMBOLS = b"#*$%&|<>"

# Character classes by byte. Continuation bytes of a multi-byte character are not counted.
CLASSES = ("lower", "upper", "digit", "white", "sentence", "symbol", "other")
_CLASS = np.full(256, 6, dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[WHITE] = 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[[b for b in range(33, 127) if _CLASS[b] == 6]] = 5
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True


class Measures:
    """Counts per document over one slice of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        texts = len(offsets) - 1
        of_byte = np.repeat(np.arange(texts), np.diff(offsets))
        character = (data & 0xC0) != 0x80
        self.classes = np.bincount(of_byte[character] * len(CLASSES) + _CLASS[data[character]],
                                   minlength=texts * len(CLASSES)).reshape(texts, -1)
        self.symbols = np.bincount(of_byte[_IS_SYMBOL[data]], minlength=texts)
        words = words_of(data, offsets)
        self.words = np.bincount(words.text, minlength=texts)
        self.word_chars = self.classes.sum(axis=1) - self.classes[:, CLASSES.index("white")]
        self.repeated = self._repeated(words, texts)
        self.word_text = words.text
        self.buckets = (words_of(data, offsets, lower=True).hashes() >> np.uint64(40)).astype(np.int64) % BUCKETS

    @staticmethod
    def _repeated(words, texts: int) -> np.ndarray:
        """Words that lie in a three-word window found more than once in their text."""
        at, found = windows(words, words.hashes(), 3)
        if not len(at):
            return np.zeros(texts, dtype=np.int64)
        key = mix(found + mix(words.text[at].astype(np.uint64) + np.uint64(1)))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(at), dtype=bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        covered = np.zeros(len(words.text), dtype=bool)
        for k in range(3):
            covered[at[twice] + k] = True
        return np.bincount(words.text[covered], minlength=texts)

    def bucket_shares(self, rows: np.ndarray) -> np.ndarray:
        """Share of each word bucket in each of the documents ``rows``."""
        place = np.full(len(self.words), -1)
        place[rows] = np.arange(len(rows))
        own = place[self.word_text]
        counts = np.bincount(own[own >= 0] * BUCKETS + self.buckets[own >= 0], minlength=len(rows) * BUCKETS)
        return counts.reshape(len(rows), BUCKETS) / np.maximum(self.words[rows], 1)[:, None]


def _reference_rows(least_words: int):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = defaultdict(lambda: np.zeros(BUCKETS + len(CLASSES))), defaultdict(int)
        for batch in batches:
            langs = np.array(batch.column("lang").fill_null("").to_pylist(), dtype=object)
            for low, high, data, offsets in slices(batch.column("text")):
                measures, own = Measures(data, offsets), langs[low:high]
                for lang in set(own.tolist()):
                    rows = np.flatnonzero((own == lang) & (measures.words >= least_words))
                    for part in np.array_split(rows, len(rows) // 256 + 1):
                        total[lang][:BUCKETS] += measures.bucket_shares(part).sum(axis=0)
                    shares = measures.classes[rows] / np.maximum(measures.classes[rows].sum(axis=1), 1)[:, None]
                    total[lang][BUCKETS:] += shares.sum(axis=0)
                    seen[lang] += len(rows)
        for lang, sums in total.items():
            at = np.flatnonzero(sums)
            yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "bucket": pa.array(at, pa.int32()), "share": pa.array(sums[at])})
            yield pa.record_batch({"lang": pa.array([lang], pa.string()), "bucket": pa.array([-1], pa.int32()), "share": pa.array([float(seen[lang])])})

    return sums


def language_references(docs: DataFrame, *, common_words: int = 64, least_words: int = 50, least_documents: int = 20,
                        text_col: str = "text", lang_col: str = "lang") -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per language, from all documents: common word buckets, their shares, and character-class shares.

    The result has one small entry per language. Languages with fewer than
    ``least_documents`` documents of ``least_words`` words have no reference.
    """
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).mapInArrow(
        _reference_rows(least_words), "lang string, bucket int, share double")
    summed = defaultdict(lambda: np.zeros(BUCKETS + len(CLASSES) + 1))
    documents = F.max(F.when(F.col("bucket") == -1, F.col("share"))).over(Window.partitionBy("lang"))
    kept = rows.groupBy("lang", "bucket").agg(F.sum("share").alias("share")).withColumn("documents", documents).where(F.col("documents") >= least_documents)
    for lang, bucket, share, _ in kept.collect():
        summed[lang][bucket] = share
    found = {}
    for lang, sums in summed.items():
        mean = sums[:-1] / sums[-1]
        common = np.argsort(-mean[:BUCKETS], kind="stable")[:common_words]
        found[lang] = common, mean[common], mean[BUCKETS:]
    return found


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) between the rows of ``p`` and the histogram ``q``."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _rest(shares: np.ndarray) -> np.ndarray:
    """Common-word shares with the share of all other words at the end."""
    return np.concatenate([shares, np.clip(1 - shares.sum(axis=-1, keepdims=True), 0, 1)], axis=-1)


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


MADE = {"n_words": LongType(), "word_chars": LongType(), "n_symbols": LongType(), "n_dup_lines": LongType(), "n_repeat_words": LongType(),
        "class_distance": DoubleType(), "word_distance": DoubleType(), "base_failed": BooleanType(), "kept": BooleanType()}


def judge_documents(docs: DataFrame, *, least_words: int = 50, repeated_percent: int = 50, max_class_distance: float = 0.3,
                    max_word_distance: float = 0.48, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with its quality measures and the verdict ``kept``.

    A document fails the base rules with fewer than ``least_words`` words, or when more
    than ``repeated_percent`` of its words lie in repeated three-word windows. Otherwise
    it is kept unless its character classes or common words lie further from its
    language's reference than allowed. Documents in languages too rare for a reference
    are judged by the base rules alone.

    A null or empty text has no words and fails. A null language counts as a language of
    its own. Repeated rows are each judged. Input columns named like a measure are
    replaced; all others pass through. An empty table gives an empty result.
    """
    references = language_references(docs, least_words=least_words, text_col=text_col, lang_col=lang_col)
    table = NumberedColumns(docs, list(MADE))
    text_col, lang_col = table[text_col], table[lang_col]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(lang_col).cast(pa.string()).fill_null("").to_pylist(), dtype=object)
            for low, high, data, offsets in slices(batch.column(text_col)):
                part, own = batch.slice(low, high - low), langs[low:high]
                m = Measures(data, offsets)
                distances = np.zeros((2, high - low))
                for lang in set(own.tolist()) & references.keys():
                    common, word_shares, class_shares = references[lang]
                    rows = np.flatnonzero((own == lang) & (m.words >= least_words))
                    for few in np.array_split(rows, len(rows) // 256 + 1):
                        shares = m.classes[few] / np.maximum(m.classes[few].sum(axis=1), 1)[:, None]
                        distances[0, few] = js_distance(shares, class_shares)
                        distances[1, few] = js_distance(_rest(m.bucket_shares(few)[:, common]), _rest(word_shares))
                failed = (m.words < least_words) | (100 * m.repeated > repeated_percent * m.words)
                kept = ~failed & (distances[0] <= max_class_distance) & (distances[1] <= max_word_distance)
                dup_lines = [_duplicate_lines(text or "") for text in part.column(text_col).to_pylist()]
                made = dict(zip(MADE, map(pa.array, (m.words, m.word_chars, m.symbols, np.array(dup_lines, dtype=np.int64), m.repeated, *distances, failed, kept))))
                yield pa.RecordBatch.from_arrays([made[c] if c in made else part.column(c) for c in schema.names], names=schema.names)

    schema = StructType(table.frame.schema.fields + [StructField(name, kind) for name, kind in MADE.items()])
    return table.restore(table.frame.mapInArrow(judge, schema))
