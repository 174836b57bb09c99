"""Near-duplicate documents by MinHash, verified in sequence with a Bayesian stopping rule.

Documents with equal shingle sets form a class with one representative. Bands of the
representatives' signatures propose candidates. A candidate pair's signatures are then
compared batch by batch, and the pair is dropped as soon as the posterior probability
that it is similar enough falls below the allowed miss probability. What is left is
verified on the full shingle sets, so no wrong link survives.

Candidates are found in two steps, so that a large group of near copies costs one
comparison per member and not one per pair. First each member of a band's bucket is
compared with one pivot. Then only buckets whose members still belong to different
components are searched, in blocks of bounded size, for links between components. A
block verifies its own candidates and returns links only, at most one for each two
components that it joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfmark.llm.components import connected_components
from shelfmark.llm.textarrays import mix, slices, word_shingles, words_of
from shelfmark.session import run_dir

BANDS, ROWS, BATCH = 36, 7, 28
SIZE = BANDS * ROWS
BLOCK = 512  # documents
BLOCK_SHINGLES = 4_000_000
_rng = np.random.default_rng(20240607)
_SEEDS = _rng.integers(0, 1 << 32, SIZE, dtype=np.uint32)
_FACTORS = _rng.integers(0, 1 << 32, SIZE, dtype=np.uint32) | np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the set's hashes under each of the signature's hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SIZE, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, ((low[at: at + 4096, None] ^ _SEEDS) * _FACTORS).min(axis=0), out=least)
    return least


@lru_cache(maxsize=8)
def required_matches(threshold: float, miss: float) -> np.ndarray:
    """Fewest equal positions, after each batch, with which a pair stays a candidate.

    With a uniform prior, the similarity after m of n equal positions follows a
    Beta(m + 1, n - m + 1) distribution. A pair stays while its probability of being at
    least ``threshold`` is at least ``miss``. That probability equals a binomial sum.
    """
    least = []
    for n in range(BATCH, SIZE + 1, BATCH):
        tail = np.cumsum([comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(n + 1)])
        least.append(int(np.argmax(tail >= miss)))
    return np.array(least)


def plausible(left: np.ndarray, right: np.ndarray, threshold: float, miss: float) -> np.ndarray:
    """Which pairs of signature rows survive all batches; each batch looks at the survivors only."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    for at, least in enumerate(required_matches(threshold, miss).tolist()):
        part = slice(at * BATCH, (at + 1) * BATCH)
        matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
        alive = alive[matches[alive] >= least]
    found = np.zeros(len(left), dtype=bool)
    found[alive] = True
    return found


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for low, high, data, offsets in slices(batch.column("text")):
                sets = word_shingles(words_of(data, offsets, lower=True), size)
                counts, prints, marks, tags, bands = [], [], [], [], []
                for own in sets:
                    counts.append(len(own))
                    prints.append((int(own.sum(dtype=np.uint64)), int(mix(own * np.uint64(3)).sum(dtype=np.uint64))))
                    least = signature(own)
                    # The low byte of each value tells equal from unequal; the high bytes of small values are all zero.
                    marks.append(least.astype(np.uint8).tobytes() if len(own) else b"")
                    keys = np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        keys = mix(keys * np.uint64(5) + least.reshape(BANDS, ROWS)[:, k])
                    tags.append(keys.astype(np.uint32).tobytes() if len(own) else b"")
                    bands.append(keys.view(np.int64) if len(own) else np.zeros(0, np.int64))
                prints = np.array(prints, dtype=np.uint64).view(np.int64)
                yield pa.record_batch({
                    "doc_id": ids.slice(low, high - low), "n_shingles": pa.array(counts, pa.int64()),
                    "print_a": pa.array(prints[:, 0].copy()), "print_b": pa.array(prints[:, 1].copy()),
                    "marks": pa.array(marks, pa.binary()), "tags": pa.array(tags, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})

    return sign


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, SIZE)


def _screen(threshold: float, miss: float):
    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keep = plausible(_matrix(batch.column("marks_a")), _matrix(batch.column("marks_b")), threshold, miss)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return screen


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= percent * (len(left) + len(right) - both)


def _search_blocks(size: int, percent: int, miss: float):
    """Links that join different components within each block pair."""

    def pairs(key: tuple, rows: list) -> Iterator[tuple[int, int]]:
        home, ids, component = (np.array([r[k] for r in rows]) for k in range(3))
        marks = np.frombuffer(b"".join(r[3] for r in rows), dtype=np.uint8).reshape(-1, SIZE)
        earlier = np.frombuffer(b"".join(r[4] for r in rows), dtype=np.uint32).reshape(-1, BANDS)[:, : key[3]]
        sets: dict[int, np.ndarray] = {}

        def shingles(at: int) -> np.ndarray:
            if at not in sets:
                _, _, data, offsets = next(slices(pa.array([rows[at][5]], pa.large_string())))
                sets[at] = word_shingles(words_of(data, offsets, lower=True), size)[0]
            return sets[at]

        for at in range(len(rows)):
            other = np.arange(at + 1, len(rows))
            # Two blocks meet to compare across; each block compares within itself in its own group.
            other = other[(component[other] != component[at]) & ((home[other] != home[at]) | (key[1] == key[2]))]
            # A pair that also meets in an earlier band is compared there.
            other = other[~(earlier[other] == earlier[at]).any(axis=1)]
            if len(other):
                near = other[plausible(np.broadcast_to(marks[at], (len(other), SIZE)), marks[other], percent / 100, miss)]
                for found in near.tolist():
                    if component[found] != component[at] and _similar(shingles(at), shingles(found), percent):
                        component[component == component[found]] = component[at]
                        yield int(ids[at]), int(ids[found])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in ("key", "low", "high", "band", "home", "doc", "component", "marks", "tags", "text")]
            for key, low, high, band, *row in zip(*columns):
                if (key, low, high, band) != current:
                    if len(rows) > 1:
                        found += pairs(current, rows)
                    current, rows = (key, low, high, band), []
                rows.append(tuple(row))
            yield _pairs(found)
        if len(rows) > 1:
            yield _pairs(list(pairs(current, rows)))

    return search


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.record_batch({"a": pa.array(columns.min(axis=1)), "b": pa.array(columns.max(axis=1))})


def _verify(size: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shingles = None, None
        for batch in batches:
            keep, lefts = [], batch.column("a").to_pylist()
            done = 0
            for low, high, data, offsets in slices(batch.column("text_b")):
                for at, right in enumerate(word_shingles(words_of(data, offsets, lower=True), size), low):
                    if lefts[at] != held:
                        _, _, own, cuts = next(slices(batch.column("text_a").slice(at, 1)))
                        held, shingles = lefts[at], word_shingles(words_of(own, cuts, lower=True), size)[0]
                    keep.append(_similar(shingles, right, percent))
                done = high
            if done:
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return verify


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80, miss: float = 1e-4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    A document's set holds its distinct shingles of ``shingle_words`` words, A-Z
    lower-cased; a shorter document has its whole word sequence as one shingle. Returns
    one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id it
    reaches over links) and ``kept`` (true on that smallest one).

    A document without words links with nothing and is kept. Rows with a null id are kept
    with a null component. Repeated rows of one id give one row. Only the id and text
    columns are read. An empty table gives an empty result.
    """
    spark, root = docs.sparkSession, run_dir(docs.sparkSession, "minhash")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{root}/{name}")

    signed = stored(source.mapInArrow(_sign(shingle_words), "doc_id long, n_shingles long, print_a long, print_b long, marks binary, tags binary, bands array<long>"), "signed")
    worded = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = worded.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("first"))
    copies = worded.select("doc_id", "print_a", "print_b").join(first, ["print_a", "print_b"]).where("doc_id > first").selectExpr("doc_id AS a", "first AS b")
    chosen = worded.join(first.select("first"), F.col("doc_id") == F.col("first"), "left_semi").dropDuplicates(["doc_id"])

    # One row per representative and band that shares its bucket with another.
    band_rows = chosen.select(F.posexplode("bands").alias("band", "key"), F.col("doc_id").alias("doc"), "n_shingles")
    shared = band_rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    meeting = stored(band_rows.join(shared, "key"), "buckets")
    # A bucket's pivot is the member that meets most others over all bands. In a group of near copies
    # that is the text they were made from, which links with copies that do not link with each other.
    met = meeting.groupBy("doc").agg(F.sum("size").alias("met"))
    pivots = meeting.join(met, "doc").groupBy("key").agg(F.max(F.struct("met", (-F.col("doc")).alias("minus"))).alias("top")).selectExpr("key", "-top.minus AS pivot")
    members = stored(meeting.drop("size").join(pivots, "key"), "members")
    marks = chosen.select(F.col("doc_id").alias("doc"), "marks", "tags")
    repeated = worded.groupBy("doc_id").count().where("count > 1").limit(1).count() > 0
    texts = source.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]) if repeated else source
    stars = members.where("doc <> pivot").selectExpr("least(pivot, doc) AS a", "greatest(pivot, doc) AS b").distinct()
    marked = (stars.join(marks.selectExpr("doc AS a", "marks AS marks_a"), "a").join(marks.selectExpr("doc AS b", "marks AS marks_b"), "b"))
    likely = marked.mapInArrow(_screen(percent / 100, miss), "a long, b long")
    paired = (likely.join(texts.selectExpr("doc_id AS a", "text AS text_a"), "a").join(texts.selectExpr("doc_id AS b", "text AS text_b"), "b")
              .select("a", "b", "text_a", "text_b"))
    links = stored(paired.mapInArrow(_verify(shingle_words, percent), "a long, b long"), "links")

    # Buckets that still hold several components, in blocks that meet pairwise.
    grouped = connected_components(links).withColumnRenamed("node", "doc")
    placed = members.join(grouped, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    mixed = (placed.groupBy("key").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("volume"), F.min("component").alias("c"), F.max("component").alias("d"))
             .where("c < d AND size > 2")
             .select("key", F.ceil(F.greatest(F.col("size") / BLOCK, F.col("volume") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    spread = (placed.join(mixed, "key").withColumn("home", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
              .select("key", "band", "home", "doc", "component", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met"))
              .withColumn("low", F.least("home", "met")).withColumn("high", F.greatest("home", "met")).drop("met"))
    described = spread.join(marks, "doc").join(texts.selectExpr("doc_id AS doc", "text"), "doc")
    dealt = described.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    crossing = dealt.select("key", "low", "high", "band", "home", "doc", "component", "marks", "tags", "text")
    more = stored(crossing.mapInArrow(_search_blocks(shingle_words, percent, miss), "a long, b long"), "more")

    components = connected_components(links.union(more).union(copies))
    documents = signed.select("doc_id", "n_shingles").dropDuplicates(["doc_id"]) if repeated else signed.select("doc_id", "n_shingles")
    return documents.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))
