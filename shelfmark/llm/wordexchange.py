"""Work on every distinct word of a corpus once, then bring the results back by position.

Documents are read in blocks. A block numbers its distinct words and keeps each
document as the array of its words' numbers, in order of position. The distinct
words of all blocks are dealt by hash, so equal words meet in one task, whichever
documents hold them, and each is worked on once. The results return to their
blocks, where the number arrays turn them back into documents.

A word crosses the network once per block that holds it, not once per occurrence,
so a word found in every document is no hot key. Words travel packed, many to a
row, by bucket of their hash.

The texts are read twice, once for the words and once for the number arrays, since
reading again is cheaper than storing. Both passes must see the same rows in the same
order, as a scan of files gives them; checksums stop a run where they did not.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 48 << 20
OUTPUT_BYTES = 16 << 20  # of text that one output batch covers
DOCUMENT, ORDER = -1, -2


def pack_numbers(values: np.ndarray) -> bytes:
    """Compress an array, byte plane by byte plane."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return values.dtype.char.encode() + zstandard.compress(planes, 1)


def unpack_numbers(data: bytes) -> np.ndarray:
    kind = np.dtype(data[:1].decode())
    planes = np.frombuffer(zstandard.decompress(data[1:]), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, -1).T).view(kind).ravel()


def pack_strings(values: list[bytes]) -> bytes:
    """Compress a list of byte strings."""
    lengths = pack_numbers(np.fromiter(map(len, values), dtype=np.uint32, count=len(values)))
    return len(lengths).to_bytes(4, "little") + lengths + zstandard.compress(b"".join(values), 1)


def unpack_strings(data: bytes) -> list[bytes]:
    size = int.from_bytes(data[:4], "little")
    ends = np.cumsum(unpack_numbers(data[4: 4 + size]), dtype=np.int64).tolist()
    joined = zstandard.decompress(data[4 + size:])
    return [joined[a:b] for a, b in zip([0, *ends], ends)]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    block, bucket, doc, size, data, weights = zip(*rows) if rows else [()] * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(block, pa.int64()), pa.array(bucket, pa.int32()), pa.array(doc, pa.int64()), pa.array(size, pa.int64()),
         pa.array(data, pa.binary()), pa.array(weights, pa.binary())],
        names=["block", "bucket", "doc", "size", "data", "weights"])


_SCHEMA = "block long, bucket int, doc long, size long, data binary, weights binary"


def _number_words(split: Callable[[str], list[bytes]], buckets: int, counted: Callable[[int], bool] | None, documents: bool):
    """Rows of either the documents' number arrays or the packed words, for the blocks of one partition."""

    def close(block: int, numbers: dict[bytes, int], weights: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        words = list(numbers)
        of = np.fromiter((zlib.crc32(w) % buckets for w in words), dtype=np.int32, count=len(words))
        order = np.argsort(of, kind="stable")
        cuts = np.searchsorted(of[order], np.arange(buckets + 1))
        rows, sums = [], []
        for bucket in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[bucket]: cuts[bucket + 1]]
            listed = [words[i] for i in own.tolist()]
            if documents:
                sums.append(_checksum(listed))
            else:
                rows.append((block, bucket, None, None, pack_strings(listed), None if weights is None else pack_numbers(weights[own])))
        if documents:
            rows.append((block, ORDER, None, None, pack_numbers(order.astype(np.uint32)), pack_numbers(np.array(sums, dtype=np.uint32))))
        yield _batch(rows)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, numbers, size, weights = TaskContext.get().partitionId() << 32, {}, 0, np.zeros(0, dtype=np.uint32)
        is_open = False
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column("doc").to_pylist(), batch.column("text")):
                whole = value.as_py() or ""
                codes = np.array([numbers.setdefault(w, len(numbers)) for w in split(whole)], dtype=np.uint32)
                if documents:
                    rows.append((block, DOCUMENT, doc_id, len(whole) if whole.isascii() else len(whole.encode()), pack_numbers(codes), None))
                elif counted and counted(doc_id):
                    if len(numbers) > len(weights):
                        weights = np.concatenate([weights, np.zeros(len(numbers), dtype=np.uint32)])
                    np.add.at(weights, codes, 1)
                size, is_open = size + len(whole), True
                if size >= BLOCK_BYTES:
                    yield _batch(rows)
                    yield from close(block, numbers, weights if counted else None)
                    block, numbers, size, rows, weights, is_open = block + 1, {}, 0, [], weights[:0], False
            if rows:
                yield _batch(rows)
        if is_open:
            if len(numbers) > len(weights):
                weights = np.concatenate([weights, np.zeros(len(numbers), dtype=np.uint32)])
            yield from close(block, numbers, weights if counted else None)

    return number


def _checksum(words: list[bytes]) -> int:
    return zlib.crc32(b"\0".join(words))


class WordBlocks:
    """A corpus as blocks of numbered distinct words."""

    def __init__(self, docs: DataFrame, split: Callable[[str], list[bytes]], *, counted: Callable[[int], bool] | None = None,
                 id_col: str = "doc_id", text_col: str = "text"):
        """Number the words that ``split`` finds in each text (a null text is empty).

        With ``counted``, each word also carries how often it occurs in the
        documents whose id ``counted`` accepts.
        """
        docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
        # The bucket count follows the input, so that one bucket's distinct words fit in a task.
        buckets = min(8192, max(256, 4 * docs.rdd.getNumPartitions()))
        #: Packed distinct words per block and bucket.
        self.words = docs.mapInArrow(_number_words(split, buckets, counted, False), _SCHEMA)
        self.documents = docs.mapInArrow(_number_words(split, buckets, None, True), _SCHEMA)

    def results(self, work: Callable[[], Callable[[list[bytes]], bytes]]) -> DataFrame:
        """Apply ``work`` to the distinct words, bucket by bucket.

        ``work()`` is called once per bucket and returns a function from a list of
        words to their packed results. It sees a word again for each further block
        that holds it, and should remember its result.
        """

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, encode = None, None
            for batch in batches:
                rows = []
                for block, bucket, data in zip(*(batch.column(c).to_pylist() for c in ("block", "bucket", "data"))):
                    if bucket != current:
                        current, encode = bucket, work()
                    words = unpack_strings(data)
                    rows.append((block, bucket, None, _checksum(words), encode(words), None))
                yield _batch(rows)

        dealt = self.words.select("block", "bucket", "data").repartition("bucket").sortWithinPartitions("bucket")
        return dealt.mapInArrow(run, _SCHEMA)

    def assemble(self, results: DataFrame, unpack: Callable[[list[bytes]], object],
                 finish: Callable[[object, list[np.ndarray], list[int], list[int]], list[pa.Array]], schema: str) -> DataFrame:
        """Bring results back to their blocks and turn them into one row per document.

        ``unpack`` receives a block's packed results and returns them as one table in
        word order, indexable by an array of word numbers (see ``reorder``). ``finish`` receives that table with
        the documents' number arrays, ids and text sizes and returns the columns of ``schema``.
        """

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, order, expected, sums, parts, table = None, None, None, [], [], None
            for batch in batches:
                codes, docs, sizes, held = [], [], [], 0

                def flush():
                    if docs:
                        yield pa.RecordBatch.from_arrays(finish(table, codes, docs, sizes), names=names)
                    codes.clear(), docs.clear(), sizes.clear()

                for block, bucket, doc, size, data, weights in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
                    if block != current:
                        yield from flush()
                        current, sums, parts, table = block, [], [], None
                    if bucket == ORDER:
                        order, expected = unpack_numbers(data), unpack_numbers(weights).tolist()
                    elif bucket >= 0:
                        parts.append(data)
                        sums.append(size)
                    else:
                        if table is None:
                            if sums != expected:
                                raise RuntimeError("the documents changed between two reads; store them before this step")
                            table, parts = reorder(unpack(parts), order), []
                        codes.append(unpack_numbers(data))
                        docs.append(doc)
                        sizes.append(size)
                        if (held := held + size) >= OUTPUT_BYTES:
                            yield from flush()
                            held = 0
                yield from flush()

        names = StructType.fromDDL(schema).names
        # Within a block: word order, results by bucket, then the documents.
        stage = F.when(F.col("bucket") == ORDER, -1).when(F.col("bucket") == DOCUMENT, 1 << 30).otherwise(F.col("bucket"))
        together = self.documents.unionByName(results).withColumn("stage", stage)
        dealt = together.repartition("block").sortWithinPartitions("block", "stage").select(*StructType.fromDDL(_SCHEMA).names)
        return dealt.mapInArrow(run, schema)


def reorder(values, order: np.ndarray):
    """Put results, given in bucket order, in the order of the words' numbers."""
    if isinstance(values, np.ndarray):
        table = np.empty_like(values)
        table[order] = values
        return table
    table = [b""] * len(order)
    for at, value in zip(order.tolist(), values):
        table[at] = value
    return table
