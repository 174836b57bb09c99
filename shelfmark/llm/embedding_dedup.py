"""Near-duplicate vectors by collisions of random projections.

Many one-dimensional random projections are taken of every vector, and grouped into
tables. Two vectors collide in a table when all its projections fall on the same side.
How many tables are needed follows from the similarity and the allowed miss
probability. Colliding vectors are verified by their exact cosine, in blocks of bounded
size. A pair counts in the first table where it collides, so no list of pairs is ever
built, and a group of near copies returns one row per member and table.

Equal vectors form a class with one representative, which stands for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from shelfmark.llm.components import connected_components
from shelfmark.session import run_dir

BLOCK = 512


def plan_tables(vectors: int, cosine: float, miss: float) -> tuple[int, int]:
    """Projections per table and number of tables.

    Tables are selective enough that unrelated vectors rarely meet, and numerous enough
    that a pair of exactly the given cosine is missed with probability ``miss`` at most.
    """
    bits = ceil(log2(max(vectors, 2))) + 5
    return bits, ceil(log(miss) / log(1 - (1 - acos(cosine) / pi) ** bits))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes and fingerprint of each usable vector; null for the others."""
    for batch in batches:
        data, prints = [], []
        for value in batch.column("embedding").to_pylist():
            vector = np.array(value if value else [np.nan], dtype=np.float64)
            usable = np.isfinite(vector).all() and vector.any()
            raw = (vector + 0.0).tobytes() if usable else None
            data.append(raw)
            prints.append(xxhash.xxh3_128_digest(raw) if usable else None)
        yield pa.record_batch({"vec_id": batch.column("vec_id"), "vector": pa.array(data, pa.binary()), "print": pa.array(prints, pa.binary())})


def unit_rows(vectors: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _project(bits: int, tables: int):
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        places = np.uint64(1) << np.arange(bits, dtype=np.uint64)
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            widths = np.array([len(v) for v in vectors])
            for width in np.unique(widths).tolist():
                if width not in directions:
                    directions[width] = np.random.default_rng(width).standard_normal((width // 8, bits * tables))
                for at in np.array_split(np.flatnonzero(widths == width), np.count_nonzero(widths == width) // 512 + 1):
                    if len(at):
                        side = (unit_rows([vectors[i] for i in at]) @ directions[width] > 0).reshape(len(at), tables, bits)
                        keys = (side * places).sum(axis=2, dtype=np.uint64).view(np.int64)
                        rows = batch.take(pa.array(at))
                        yield pa.record_batch({"doc": rows.column("doc"), "size": rows.column("size"), "vector": rows.column("vector"),
                                               "keys": pa.array(list(keys), pa.list_(pa.int64()))})

    return project


def _compare(cosine: float):
    """Links of each member of a block pair: how many are new in this table, and the smallest id reached."""

    def links(key: tuple, rows: list[tuple]) -> Iterator[tuple[int, int, int]]:
        table, _, low, high = key
        home, docs, sizes = (np.array([r[k] for r in rows]) for k in range(3))
        widths = np.array([len(r[3]) for r in rows])
        near = np.zeros((len(rows), len(rows)), dtype=bool)
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            unit = unit_rows([rows[i][3] for i in at])
            near[np.ix_(at, at)] = unit @ unit.T >= cosine
        np.fill_diagonal(near, False)
        if low != high:
            near &= home[:, None] != home
        if not near.any():
            return
        left, right = np.nonzero(near)
        keys = np.frombuffer(b"".join(r[4] for r in rows), dtype=np.int64).reshape(len(rows), -1)
        fresh = np.ones(len(left), dtype=bool)
        for part in range(0, len(left), 1 << 14):
            own = slice(part, part + (1 << 14))
            fresh[own] = ~(keys[left[own], :table] == keys[right[own], :table]).any(axis=1)
        counts = np.bincount(left[fresh], weights=sizes[right[fresh]], minlength=len(rows)).astype(np.int64)
        reached, before = docs.copy(), None
        while before is None or (reached != before).any():
            before = reached.copy()
            np.minimum.at(reached, left, before[right])
        for at in np.unique(left).tolist():
            yield int(docs[at]), int(counts[at]), int(reached[at])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []

        def packed(found: list) -> pa.RecordBatch:
            return pa.record_batch(dict(zip(("doc", "links", "reached"), map(pa.array, np.array(found, dtype=np.int64).reshape(-1, 3).T.copy()))))

        for batch in batches:
            found = []
            columns = [batch.column(c).to_pylist() for c in ("table", "key", "low", "high", "home", "doc", "size", "vector", "keys")]
            for table, key, low, high, *row in zip(*columns):
                if (table, key, low, high) != current:
                    if len(rows) > 1:
                        found += links(current, rows)
                    current, rows = (table, key, low, high), []
                rows.append((*row[:4], np.array(row[4], dtype=np.int64).tobytes()))
            yield packed(found)
        if len(rows) > 1:
            yield packed(list(links(current, rows)))

    return compare


def link_vectors(embeddings: DataFrame, *, cosine: float = 0.9, miss: float = 0.002, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links between vectors with a cosine of at least ``cosine``, and the groups they form.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked with it),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (true on that one).
    No found link is below ``cosine``; a pair of exactly that cosine is missed with
    probability ``miss``, a closer pair with less.

    Vectors that are null, empty, zero or hold null or non-finite parts link with nothing,
    and neither do vectors of different length. Repeated rows count as separate vectors.
    Rows with a null id are returned without links. Only the id and vector columns are read.
    An empty table gives an empty result.
    """
    spark, root = embeddings.sparkSession, run_dir(embeddings.sparkSession, "vector-links")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{root}/{name}")

    source = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
    read = stored(source.mapInArrow(_vectors, "vec_id long, vector binary, print binary"), "vectors")
    usable = read.where("print IS NOT NULL AND vec_id IS NOT NULL")
    classes = stored(usable.groupBy("print").agg(F.min("vec_id").alias("doc"), F.count("*").alias("size"), F.first("vector").alias("vector")), "classes")
    bits, tables = plan_tables(classes.count(), cosine, miss)
    signed = stored(classes.select("doc", "size", "vector").mapInArrow(_project(bits, tables), "doc long, size long, vector binary, keys array<long>"), "projected")

    places = signed.select("doc", F.posexplode("keys").alias("table", "key"))
    shared = places.groupBy("table", "key").agg(F.count("*").alias("members")).where("members > 1").select("table", "key", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))
    spread = (places.join(shared, ["table", "key"]).withColumn("home", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
              .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("table", "key", "home", "doc", F.least("home", "met").alias("low"), F.greatest("home", "met").alias("high")))
    order = ["table", "key", "low", "high"]
    dealt = spread.join(signed, "doc").repartition(*order).sortWithinPartitions(*order).select(*order, "home", "doc", "size", "vector", "keys")
    links = stored(dealt.mapInArrow(_compare(cosine), "doc long, links long, reached long"), "links")

    components = connected_components(links.where("doc <> reached").selectExpr("doc AS a", "reached AS b"))
    totals = links.groupBy("doc").agg(F.sum("links").alias("links")).join(components, F.col("doc") == F.col("node"), "left")
    groups = classes.select("print", "doc", "size").join(totals.select("doc", "links", "component"), "doc", "left")
    result = read.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("print")).alias("print")).join(groups, "print", "left")
    component = F.coalesce("component", "doc", "vec_id")
    return result.select("vec_id", F.coalesce(F.col("size") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
