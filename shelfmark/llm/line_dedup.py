"""Drop lines that several documents share, keeping them in one document only.

Lines are exploded with their positions and reduced to a 128-bit hash of their
normalised text. Distinct documents are counted per hash: Spark first deals out
pairs of hash and document, and adds up counts per hash after that, so a line found
in a third of all documents is counted by many tasks. The lines to drop come back as positions per document, and each document is put
together again from the others in one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfmark.llm.columns import NumberedColumns

STRIPPED = b" \t\n\x0b\x0c\r"


def _line_rows(least: int, ids: str, text: str):
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, line, digests = [], [], []
            for doc_id, value in zip(batch.column(ids).to_pylist(), batch.column(text)):
                whole = value.as_py()
                if doc_id is None or not whole:
                    continue
                for at, raw in enumerate(whole.encode().lower().split(b"\n")):
                    key = raw.strip(STRIPPED)
                    if len(key) < least or len(key) < 4 * least and len(key.decode()) < least:
                        continue
                    doc.append(doc_id)
                    line.append(at)
                    digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(line, pa.int64()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
                names=["doc", "line", "key_a", "key_b"])

    return explode


def _reassemble(columns: list[str], text: str):
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_lines, n_dropped = [], [], []
            for value, dropped in zip(batch.column(text), batch.column("_dropped_lines").to_pylist()):
                lines = (value.as_py() or "").split("\n")
                gone = set(dropped or ())
                kept.append("\n".join([x for at, x in enumerate(lines) if at not in gone]) if gone else value.as_py())
                n_lines.append(len(lines))
                n_dropped.append(len(gone))
            made = {text: pa.array(kept, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch.column(c) for c in columns], names=columns)

    return rebuild


def drop_shared_lines(docs: DataFrame, *, min_chars: int = 10, min_documents: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with shared lines removed from every document but the one with the smallest id.

    A line's key is its text without white space at both ends and with A-Z
    lower-cased. Keys of at least ``min_chars`` characters that occur in ``min_documents`` or
    more documents lose all their lines except in the smallest id holding them, where
    every repeat stays. The other lines keep their order and exact text.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; input columns of those
    names are replaced, all others pass through. A null text stays null and counts
    as one empty line. Rows with a null id are kept whole and count for no line.
    Repeated rows of one id count as one document. An empty table gives an empty result.
    """
    lines = docs.select(id_col, text_col).mapInArrow(
        _line_rows(min_chars, id_col, text_col), "doc long, line long, key_a long, key_b long")
    shared = (lines.groupBy("key_a", "key_b").agg(F.min("doc").alias("first_doc"), F.count_distinct("doc").alias("documents"))
              .where(F.col("documents") >= min_documents).drop("documents"))
    dropped = (lines.join(shared, ["key_a", "key_b"]).where("doc > first_doc")
               .groupBy(F.col("doc").alias("_dropped_doc")).agg(F.collect_set("line").alias("_dropped_lines")))
    table = NumberedColumns(docs, ["n_lines", "n_dropped"])
    schema = StructType([*table.frame.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    joined = table.frame.join(dropped, table.frame[table[id_col]] == dropped["_dropped_doc"], "left").drop("_dropped_doc")
    return table.restore(joined.mapInArrow(_reassemble(schema.names, table[text_col]), schema))
