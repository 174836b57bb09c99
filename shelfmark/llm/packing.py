"""Pack tokenised documents into sequences of equal capacity with as few sequences as possible.

The plan works on how many pieces there are of each length, so it costs the same for
any number of documents. From the longest length down, the rest of a sequence is
looked up among the sums of one, two and three available lengths. A combination that
fills it exactly is used as often as its lengths last. Where none does, the largest
fitting lengths go in (best fit), for which a share of the short pieces is kept. Pieces then take their places by their rank among
the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shelfmark.llm.chunkencoder import encoder
from shelfmark.operators.joins import bounded_broadcast
from shelfmark.session import run_dir

RESERVED = 10, 25, 50, 75  # percent
BROADCAST_ROWS = 2_000_000  # one per task and length, 16 bytes of numbers each


def _exact_fill(free: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths whose sum is ``gap``, the longest first."""
    if free[gap]:
        return (gap,)
    sizes = np.flatnonzero(free[:gap])
    if not len(sizes):
        return None
    for first in (0, *sizes[::-1].tolist()):
        rest = gap - first
        if first and 3 * first < gap:
            break
        longer = sizes[(sizes < rest) & (2 * sizes >= rest)]
        if first:
            longer = longer[longer <= first]
        for second in longer[free[rest - longer] > 0][::-1].tolist():
            found = tuple(x for x in (first, second, rest - second) if x)
            if all(free[x] >= n for x, n in Counter(found).items()):
                return found
    return None


def _reserve(counts: np.ndarray, percent: int) -> np.ndarray:
    """How many pieces of each length exact fills leave alone: ``percent`` of those up to half of the capacity."""
    held = np.cumsum(counts) * percent // 100
    held[len(counts) // 2 + 1:] = held[len(counts) // 2]
    return np.diff(held, prepend=0)


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that fill a sequence, with how many sequences use each.

    ``counts[n]`` is the number of pieces of length ``n``, up to the capacity. Exact fills alone
    would use up the short pieces and leave later sequences with gaps that nothing fits. Some
    short pieces are therefore kept for the sequences that only best fit can fill. How many are
    needed depends on the lengths, so a few shares are tried and the smallest plan is taken.
    """
    return min((_plan(counts, _reserve(counts, percent)) for percent in RESERVED), key=lambda plan: sum(uses for _, uses in plan))


def _plan(counts: np.ndarray, reserve: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    capacity = len(counts) - 1
    free, plan = counts.astype(np.int64), []
    for longest in range(capacity, 0, -1):
        reserve[longest] = 0
        while free[longest]:
            usable = free - reserve
            usable[longest] -= 1
            gap = capacity - longest
            fill = _exact_fill(usable, gap) if gap else ()
            if fill is None:
                fill, usable = _best_fit(free, longest, gap), free.copy()
            else:
                usable[longest] += 1
            pattern = (longest, *fill)
            uses = min(int(usable[x]) // n for x, n in Counter(pattern).items())
            for x in pattern:
                free[x] -= uses
            reserve = np.minimum(reserve, free)
            plan.append((pattern, uses))
    return plan


def _best_fit(free: np.ndarray, longest: int, gap: int) -> list[int]:
    """The largest available lengths that fit into ``gap`` beside one piece of length ``longest``, one after the other."""
    rest, fill = free.copy(), []
    rest[longest] -= 1
    while gap and len(fits := np.flatnonzero(rest[1: gap + 1])):
        fill.append(int(fits[-1]) + 1)
        rest[fill[-1]] -= 1
        gap -= fill[-1]
    return fill


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per length: the first rank of each run of equal places, its first sequence and its offset."""
    runs, used, sequence = defaultdict(list), Counter(), 0
    for pattern, uses in plan:
        for length, offset in zip(pattern, (0, *accumulate(pattern))):
            runs[length].append((used[length], sequence, offset))
            used[length] += uses
        sequence += uses
    return {length: tuple(np.array(column, dtype=np.int64) for column in zip(*rows)) for length, rows in runs.items()}


def _cut(vocabulary: str, end_id: int, capacity: int, with_ids: bool):
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, ranks = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(vocabulary).encode(batch.column("text").to_pylist())):
                ids += end
                total = len(ids) // 4
                first = total if total <= capacity else total % capacity or capacity
                start, stop, piece = 0, first, 0
                while start < total:
                    own = ids[4 * start: 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), task, ranks[stop - start],
                                 np.frombuffer(own, dtype="<i4") if with_ids else None))
                    ranks[stop - start] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            if rows:
                doc, piece, start, length, crc, of, rank, own = zip(*rows)
                columns = [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc)),
                           pa.array(of, pa.int32()), pa.array(rank, pa.int64()), pa.array(own, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"])

    return cut


def _place(places: dict, columns: list[str]):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(length), dtype=np.int64), np.zeros(len(length), dtype=np.int64)
            for size in np.unique(length).tolist():
                at = np.flatnonzero(length == size)
                first_rank, first_sequence, place_offset = places[size]
                run = np.searchsorted(first_rank, rank[at], side="right") - 1
                sequence[at] = first_sequence[run] + rank[at] - first_rank[run]
                offset[at] = place_offset[run]
            made = {"sequence_id": pa.array(sequence), "offset": pa.array(offset)}
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch.column(c) for c in columns], names=columns)

    return place


def pack_documents(docs: DataFrame, vocabulary_path: str, *, capacity: int = 1024, end_id: int = 2, with_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document, add ``end_id``, and give each piece a place in a sequence.

    Documents of at most ``capacity`` tokens stay whole. Longer ones are cut into full
    pieces, after a shorter first piece for the remainder. Returns per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length``, ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``
    (its place, without gaps from 0), and ``ids`` if ``with_ids`` is set.

    A null or empty text is one piece holding only the end id. Repeated rows are packed
    each; null ids pass through. Only the id and text columns are read. An empty table
    gives an empty result.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    spark = docs.sparkSession
    kind = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long, ids array<int>"
    # Ranks are only valid for the rows of the run that made them, so the pieces are stored.
    path = run_dir(spark, "packing")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    source.mapInArrow(_cut(vocabulary, end_id, capacity, with_ids), kind).write.parquet(path)
    pieces = spark.read.schema(kind).parquet(path)

    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # one row per length
        counts[row.length] = row.pieces
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("earlier"))
    # Most pieces of long documents have the full length. A shuffle by task and length would gather them in a few partitions.
    ranked = pieces.join(bounded_broadcast(before, BROADCAST_ROWS), ["task", "length"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank", *["ids"] * with_ids).mapInArrow(
        _place(_places(plan_sequences(counts)), columns), schema)
