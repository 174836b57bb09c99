"""Mine hard negatives: vectors of another class that score close below an anchor's positives.

Vectors lie in blocks that store one dimension after the other. For each anchor, a block's
dimensions are read in descending order of the anchor's magnitudes. After every few of them,
the smallest and largest values of the dimensions still to come bound what each candidate can
reach. Candidates that cannot come among the best, or into the wanted range of scores, leave
the bitmap; those left at the end have exact scores.

The first scan finds each anchor's positives, the second its negatives below each positive.
Anchors are themselves put in groups of bounded size, and a scan takes one group past all
blocks. Each task carries its best candidates from block to block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfmark.llm.wordexchange import pack_numbers, unpack_numbers
from shelfmark.session import run_dir

BLOCK_VECTORS = 4096
ANCHORS_AT_ONCE = 16_384
STEP = 8
_ROWS = "block long, id long, label long, vector array<long>, positives array<struct<id: long, score: long>>"
_STORED = "block long, ids binary, labels binary, size int, dimensions binary, positive_ids binary, positive_scores binary"
_NONE = np.iinfo(np.int64).min


def usable_vectors(vectors: DataFrame, *, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id``, ``label`` and the vector in whole numbers, without rows that lack a label or a finite component."""
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
            .where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
            .select("id", "label", F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("vector"))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector"))


def _store(rows: DataFrame, per_block: int, job: str) -> tuple[DataFrame, int]:
    """Put rows into blocks of about ``per_block`` vectors, dimension by dimension."""
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, job)
    blocks = max(1, -(-rows.count() // per_block))
    if "positives" not in rows.columns:
        rows = rows.withColumn("positives", F.lit(None).cast("array<struct<id: long, score: long>>"))
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "label", "vector", "positives")
    dealt.repartition(blocks, "block").sortWithinPartitions("block", "id").mapInArrow(_columns, _STORED).write.parquet(path)
    return spark.read.schema(_STORED).parquet(path), blocks


def _matrix(rows: list[list[int]], fill: int = 0) -> np.ndarray:
    """Rows as a matrix with one line per position; shorter rows end in ``fill``."""
    sizes = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows))
    made = np.full((int(sizes.max(initial=0)), len(rows)), fill, dtype=np.int64)
    for at, row in enumerate(rows):
        made[: len(row), at] = row
    return made


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for block, own in groupby(rows, key=lambda row: row[0]):
        _, ids, labels, vectors, positives = zip(*own)
        matrix = _matrix(vectors)
        kind = next(k for k in (np.int16, np.int32, np.int64) if not matrix.size or np.iinfo(k).min <= matrix.min() and matrix.max() <= np.iinfo(k).max)
        known = [_matrix([[p[field] for p in own or ()] for own in positives], -1) for field in ("id", "score")]
        made = {"block": block, "ids": pack_numbers(np.array(ids)), "labels": pack_numbers(np.array(labels)), "size": len(ids), "dimensions": pack_numbers(matrix.astype(kind)),
                "positive_ids": pack_numbers(known[0]), "positive_scores": pack_numbers(known[1])}
        yield pa.RecordBatch.from_pylist([made], schema=pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("labels", pa.binary()), ("size", pa.int32()),
                                                                   ("dimensions", pa.binary()), ("positive_ids", pa.binary()), ("positive_scores", pa.binary())]))


class Block:
    """Vectors by dimension, with the range of each dimension."""

    def __init__(self, row: dict, prefix: str = ""):
        self.ids, self.labels = unpack_numbers(row[prefix + "ids"]), unpack_numbers(row[prefix + "labels"])
        self.values = unpack_numbers(row[prefix + "dimensions"]).reshape(-1, row[prefix + "size"]).astype(np.int64)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def exact(self, largest: int) -> np.ndarray:
        """The values as floating-point numbers, which multiply faster, where sums of products stay exact."""
        most = max(int(np.abs(self.values).max(initial=0)), 1) * max(largest, 1) * max(len(self.values), 1)
        return self.values.astype(np.float64) if most < 1 << 53 else self.values


def scan(values: np.ndarray, low: np.ndarray, high: np.ndarray, anchor: np.ndarray, alive: np.ndarray,
         keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that ``keep`` never gives up, and their exact scores.

    ``keep`` gets the least and the most that each candidate can score after the dimensions read so far.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    weights = anchor[order]
    ends = np.sort([weights * low[order], weights * high[order]], axis=0)
    least, most = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), dtype=ends.dtype)], axis=1)
    scores = np.zeros(len(alive), dtype=values.dtype)
    for start in range(0, len(order), STEP):
        if not len(alive):
            break
        stop = min(start + STEP, len(order))
        scores += weights[start:stop].astype(values.dtype) @ values[order[start:stop]][:, alive]
        kept = keep(scores + least[stop], scores + most[stop])
        alive, scores = alive[kept], scores[kept]
    return alive, scores.astype(np.int64)


def _merge(best: list[tuple[int, int]], scores: np.ndarray, ids: np.ndarray, top: int) -> list[tuple[int, int]]:
    """The ``top`` pairs of score and id so far, the highest score first, equal ones by id."""
    if len(scores) > top:
        least = np.partition(scores, -top)[-top]
        ids, scores = ids[scores >= least], scores[scores >= least]
    order = np.lexsort((ids, -scores))[:top]
    return sorted([*best, *zip(scores[order].tolist(), ids[order].tolist())], key=lambda pair: (-pair[0], pair[1]))[:top]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, Block, dict]]:
    """Each block of vectors with the group of anchors beside it."""
    anchors, number, row = None, None, None
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            if anchors is None or number != row["anchor_block"]:
                anchors, number = Block(row, "anchor_"), row["anchor_block"]
            yield Block(row), anchors, row


def _find_positives(top: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {}
        for block, anchors, _ in _pairs(batches):
            values = block.exact(int(np.abs(anchors.values).max(initial=0)))
            members = {label: np.flatnonzero(block.labels == label) for label in np.unique(block.labels).tolist()}
            for at, (anchor, label) in enumerate(zip(anchors.ids.tolist(), anchors.labels.tolist())):
                own = members.get(label)
                if own is None:
                    continue
                known = best.get(anchor, [])
                floor = known[-1][0] if len(known) == top else _NONE

                def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
                    return most >= (max(floor, np.partition(least, -top)[-top]) if len(least) > top else floor)

                found, scores = scan(values, block.low, block.high, anchors.values[:, at], own[block.ids[own] != anchor], keep)
                best[anchor] = _merge(known, scores, block.ids[found], top)
        rows = [(anchor, other, score) for anchor, pairs in best.items() for score, other in pairs]
        yield _record(rows, ["anchor_id", "positive_id", "score"])

    return find


def _find_negatives(top: int, lowest: int, highest: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int, int], list[tuple[int, int]]] = {}
        for block, anchors, row in _pairs(batches):
            values = block.exact(int(np.abs(anchors.values).max(initial=0)))
            ids, scores_of = (unpack_numbers(row[f"anchor_positive_{field}"]).reshape(-1, len(anchors.ids)) for field in ("ids", "scores"))
            others = {label: np.flatnonzero(block.labels != label) for label in np.unique(anchors.labels).tolist()}
            for at, (anchor, label) in enumerate(zip(anchors.ids.tolist(), anchors.labels.tolist())):
                # A positive's wanted range in whole scores. A negative score has none, nor has a missing positive.
                wanted = [((anchor, other, score), -(-lowest * score // 100), highest * score // 100)
                          for other, score in zip(ids[:, at].tolist(), scores_of[:, at].tolist()) if score >= 0]
                if not wanted:
                    continue
                floor = min(max(low, best[key][-1][0]) if len(best.get(key, ())) == top else low for key, low, _ in wanted)
                ceiling = max(high for _, _, high in wanted)
                found, scores = scan(values, block.low, block.high, anchors.values[:, at], others[label], lambda least, most: (most >= floor) & (least <= ceiling))
                for key, low, high in wanted:
                    inside = (scores >= low) & (scores <= high)
                    if inside.any():
                        best[key] = _merge(best.get(key, []), scores[inside], block.ids[found[inside]], top)
        rows = [(*key, other, score) for key, pairs in best.items() for score, other in pairs]
        yield _record(rows, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return find


def _record(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=names)


def _scan_all(blocks: DataFrame, anchors: DataFrame, groups: int, work: Callable, schema: str, job: str) -> DataFrame:
    """Take each group of anchors past all blocks."""
    spark, path = blocks.sparkSession, run_dir(blocks.sparkSession, job)
    anchors = anchors.select(*[F.col(name).alias(f"anchor_{name}") for name in anchors.columns])
    for group in range(groups):
        # One row with about ANCHORS_AT_ONCE vectors, so it can be sent to every task.
        own = F.broadcast(anchors.where(F.col("anchor_block") == group))
        blocks.withColumn("group", F.lit(group).cast("long")).join(own, F.col("group") == F.col("anchor_block")).drop("group").mapInArrow(
            work, schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, *, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
                        scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a range of scores.

    ``anchor`` is a condition on ``vectors`` that selects the anchors. Components become whole numbers,
    ``floor(scale * x)``, and a score is the inner product with the anchor. Positives are the ``positives``
    highest other rows of the anchor's label. A negative's score is ``lowest`` to ``highest`` per cent of its
    positive's. Equal scores rank by ascending id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Rows with the
    same id count once; where they differ, the smallest label and vector count. Shorter vectors are compared as
    if they ended in zeros. Anchors without positives, positives without negatives and an empty table give no rows.
    """
    parts = {"id_col": id_col, "vector_col": vector_col, "label_col": label_col, "scale": scale}
    rows = usable_vectors(vectors, **parts)
    blocks, _ = _store(rows, BLOCK_VECTORS, "vectors")
    asked = rows.join(vectors.where(anchor).select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
    groups = _store(asked, ANCHORS_AT_ONCE, "anchors")
    close = _scan_all(blocks, *groups, _find_positives(positives), "anchor_id long, positive_id long, score long", "positives")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    best = close.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= positives)
    listed = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives"))
    groups = _store(asked.join(listed, "id"), ANCHORS_AT_ONCE, "anchors-with-positives")
    found = _scan_all(blocks, *groups, _find_negatives(negatives, lowest, highest),
                      "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", "negatives")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
