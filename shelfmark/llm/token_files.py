"""Write a corpus as token-id files of equal-length sequences, and read them back.

Documents are put in ascending id order, their ids joined to one stream, and the
stream cut into sequences. A file is an Arrow IPC file whose batches hold two
fixed-size-list columns, ``ids`` and ``mask`` (false on the padding at a file's end).
Fixed-size lists have no offsets, so any sequence can be read from a memory map
without copying or decoding. Beside each file lies an index of its documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfmark.llm.chunkencoder import encoder

BATCH_SEQUENCES = 256


# Names that Spark's file systems go by and Arrow's name for the same store.
_SCHEMES = {"s3a": "s3", "s3n": "s3", "s3": "s3", "hdfs": "hdfs", "viewfs": "viewfs", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}


def shared_path(spark: SparkSession, folder: str) -> str:
    """The folder's full address, as Spark would read it: without a scheme it lies in the default file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def resolve(address: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a full address. An unknown scheme stops the run, and nothing is written elsewhere."""
    scheme, _, rest = address.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    if scheme not in _SCHEMES or not rest.startswith("//"):
        raise ValueError(f"token files cannot be written to {address}: unknown file system {scheme!r}")
    return fs.FileSystem.from_uri(f"{_SCHEMES[scheme]}:{rest}")


class _SequenceWriter:
    """Cuts a stream of ids into fixed-size lists and writes them batch by batch."""

    def __init__(self, sink, length: int, kind: np.dtype):
        self.length, self.kind, self.held, self.count = length, kind, [], 0
        self.lists = pa.list_(pa.from_numpy_dtype(kind), length), pa.list_(pa.bool_(), length)
        self.file = pa.ipc.new_file(sink, pa.schema([("ids", self.lists[0]), ("mask", self.lists[1])]))

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.kind))
        self.count += len(ids)
        full = BATCH_SEQUENCES * self.length
        if self.count >= full:
            joined = np.concatenate(self.held)
            for low in range(0, len(joined) - full + 1, full):
                self._write(joined[low: low + full], full)
            self.held = [joined[len(joined) // full * full:].copy()]
            self.count = len(self.held[0])

    def _write(self, ids: np.ndarray, valid: int) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(ids), type=self.lists[0]),
                   pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < valid), type=self.lists[1])]
        self.file.write_batch(pa.record_batch(columns, names=["ids", "mask"]))

    def close(self) -> None:
        if self.count:
            joined = np.concatenate(self.held)
            self._write(np.pad(joined, (0, -len(joined) % self.length)), len(joined))
        self.file.close()


def _write_part(vocabulary: str, folder: str, length: int, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        context = TaskContext.get()
        store, root = resolve(folder)
        name, attempt = f"{root}/part-{context.partitionId():06d}", f".attempt-{context.taskAttemptId()}"
        kind = np.dtype("<u2" if encoder(vocabulary).largest_id < 1 << 16 else "<u4")
        doc_ids, lengths, writer = [], [], None
        with store.open_output_stream(name + ".arrow" + attempt) as sink:
            writer = _SequenceWriter(sink, length, kind)
            for batch in batches:
                doc_ids += batch.column("doc_id").to_pylist()
                for ids in encoder(vocabulary).encode(batch.column("text").to_pylist()):
                    own = np.append(np.frombuffer(ids, dtype="<u4"), np.uint32(end_id))
                    lengths.append(len(own))
                    writer.add(own)
            writer.close()
        starts = np.cumsum([0, *lengths], dtype=np.int64)
        index = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "start": starts[:-1], "length": pa.array(lengths, pa.int64())})
        with store.open_output_stream(name + ".index.arrow" + attempt) as sink, pa.ipc.new_file(sink, index.schema) as file:
            file.write_table(index)
        # A finished attempt takes its final name in one step; a repeated task writes the same bytes.
        for suffix in (".arrow", ".index.arrow"):
            store.move(name + suffix + attempt, name + suffix)
        if doc_ids:
            yield pa.record_batch({"part": pa.array([context.partitionId()], pa.int32()), "tokens": pa.array([int(starts[-1])], pa.int64())})

    return write


def write_token_files(docs: DataFrame, vocabulary_path: str, folder: str, *, sequence_length: int = 2048, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> list[tuple[int, int, int]]:
    """Encode every document, add ``end_id``, and write the files into ``folder``.

    ``folder`` must be new and reachable from every executor. Returns (part number,
    ids in earlier parts, ids in the part) per file. A null or empty text has only the
    end id. Rows with a null id come first; repeated rows are all written.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    folder = shared_path(docs.sparkSession, folder)
    store, root = resolve(folder)
    store.create_dir(root, recursive=True)
    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(_write_part(vocabulary, folder, sequence_length, end_id), "part int, tokens long").collect()
    parts, before = [], 0
    for part, tokens in sorted(map(tuple, written)):
        parts.append((part, before, tokens))
        before += tokens
    return parts


def read_sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a local file. The ids are a view into its memory map."""
    with pa.memory_map(path) as source:
        batch = pa.ipc.open_file(source).get_batch(number // BATCH_SEQUENCES)
        ids, mask = (batch.column(c)[number % BATCH_SEQUENCES].values for c in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def _read_part(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = resolve(folder)
        for batch in batches:
            for part, before in zip(batch.column("part").to_pylist(), batch.column("before").to_pylist()):
                name = f"{root}/part-{part:06d}"
                with store.open_input_file(name + ".index.arrow") as source:
                    index = pa.ipc.open_file(source).read_all()
                ends = (index["start"].to_numpy() + index["length"].to_numpy()).tolist()
                sums, crc, at, doc = [], 0, 0, 0
                with store.open_input_file(name + ".arrow") as source:
                    file = pa.ipc.open_file(source)
                    for number in range(file.num_record_batches):
                        held = file.get_batch(number)
                        valid = np.count_nonzero(held.column("mask").flatten().to_numpy(zero_copy_only=False))
                        ids = held.column("ids").flatten().to_numpy()[:valid].astype("<u4")
                        low = 0
                        while doc < len(ends) and ends[doc] <= at + len(ids):
                            sums.append(zlib.crc32(ids[low: ends[doc] - at], crc))
                            low, crc, doc = ends[doc] - at, 0, doc + 1
                        crc, at = zlib.crc32(ids[low:], crc), at + len(ids)
                yield pa.record_batch({"doc_id": index["doc_id"].combine_chunks(), "start": pa.array(index["start"].to_numpy() + before),
                                       "n_tokens": index["length"].combine_chunks(), "ids_crc32": pa.array(sums, pa.int64())})

    return read


def read_token_files(spark, folder: str, parts: list[tuple[int, int, int]]) -> DataFrame:
    """Every document found in the files: its place in the whole stream, its length and a checksum of its ids."""
    folder = shared_path(spark, folder)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    listed = spark.createDataFrame(parts, "part int, before long, tokens long")
    return listed.repartition(max(1, len(parts))).mapInArrow(_read_part(folder), schema)
