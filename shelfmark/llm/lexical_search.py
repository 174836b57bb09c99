"""Ranked search by shared terms over a length-stratified index.

The index keeps documents by their length in terms. A search turns lengths into the
normaliser ``m``; documents of equal ``m`` form a stratum. A term's postings lie by stratum,
and by frequency within one, so what an occurrence count is worth there (its impact) is
computed once for all documents that share it. The highest impact of each of an item's
terms bounds what a stratum's documents can score. Strata are visited from the highest bound
down, and none is visited whose bound lies below the worst of the best documents found.

The index is a table with a row per few megabytes of text, so it is built without a shuffle
and later loads may add rows. Each task carries its best documents from row to row; only
those meet in the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfmark.llm.terms import item_groups, ranges, terms_of
from shelfmark.llm.textarrays import slices
from shelfmark.llm.wordexchange import pack_numbers, unpack_numbers

BLOCK_TERMS = 2 << 20
ITEM_TERMS = 8192
FIRST_VISIT = 512
INDEX_SCHEMA = ("documents long, terms long, ids binary, lengths binary, keys binary, key_groups binary, "
                "frequencies binary, group_sizes binary, postings binary")


def _smallest(values: np.ndarray) -> bytes:
    return pack_numbers(values.astype(np.min_scalar_type(int(values.max(initial=0)))))


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), dtype=bool), keys[1:] != keys[:-1]]))


def index_row(ids: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> dict:
    """The index of some documents, given all their terms in order."""
    order = np.lexsort((ids, lengths))
    place = np.empty(len(ids), dtype=np.int64)
    place[order] = np.arange(len(ids))
    stratum = np.unique(lengths[order], return_inverse=True)[1]
    keys, term = np.unique(hashes, return_inverse=True)
    pairs, frequency = np.unique(term * len(ids) + np.repeat(place, lengths), return_counts=True)
    term, doc = np.divmod(pairs, len(ids))
    group = (term * (stratum[-1] + 1) + stratum[doc]) * (int(frequency.max()) + 1) + frequency
    by_group = np.argsort(group, kind="stable")
    firsts = _firsts(group[by_group])
    return {"documents": len(ids), "terms": len(hashes), "ids": pack_numbers(ids[order]), "lengths": _smallest(lengths[order]),
            "keys": pack_numbers(np.diff(keys, prepend=np.uint64(0))), "key_groups": _smallest(np.bincount(term[by_group][firsts], minlength=len(keys))),
            "frequencies": _smallest(frequency[by_group][firsts]), "group_sizes": _smallest(np.diff(firsts, append=len(group))),
            "postings": _smallest(doc[by_group])}


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0

    def close() -> pa.RecordBatch:
        row = index_row(*(np.concatenate(column) for column in zip(*parts)))
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([(k, pa.int64() if isinstance(v, int) else pa.binary()) for k, v in row.items()]))

    for batch in batches:
        for low, high, data, offsets in slices(batch.column("text")):
            words = terms_of(data, offsets)
            lengths = np.diff(words.bounds())
            ids = batch.column("doc").slice(low, high - low).to_numpy(zero_copy_only=False)
            if len(words.starts):
                parts.append((ids[lengths > 0], lengths[lengths > 0], words.hashes()))
                held += len(words.starts)
            if held >= BLOCK_TERMS:
                yield close()
                parts, held = [], 0
    if parts:
        yield close()


def build_index(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every document that has a term. Store the result to search it more than once.

    Texts that are null or have no terms, and rows with a null id, are left out. Repeated rows
    are documents of their own. An empty table gives an empty index.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL AND text IS NOT NULL")
    return source.mapInArrow(_index, INDEX_SCHEMA)


class Postings:
    """Postings of the given terms in one row of the index."""

    def __init__(self, row: dict, terms: np.ndarray):
        keys, key_groups = np.cumsum(unpack_numbers(row["keys"]), dtype=np.uint64), unpack_numbers(row["key_groups"]).astype(np.int64)
        at = np.minimum(np.searchsorted(keys, terms), len(keys) - 1)
        found = np.flatnonzero(keys[at] == terms)
        groups = ranges((np.cumsum(key_groups) - key_groups)[at[found]], key_groups[at[found]])
        sizes = unpack_numbers(row["group_sizes"]).astype(np.int64)
        self.term = np.repeat(found, key_groups[at[found]])
        self.frequency = unpack_numbers(row["frequencies"])[groups].astype(np.int64)
        self.sizes = sizes[groups]
        self.doc = unpack_numbers(row["postings"])[ranges((np.cumsum(sizes) - sizes)[groups], self.sizes)].astype(np.int64)
        self.per_term = np.bincount(self.term, weights=self.sizes, minlength=len(terms)).astype(np.int64)


def _count_documents(terms: np.ndarray):
    """In how many documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for at in range(len(batch)):
                total += Postings(batch.slice(at, 1).to_pylist()[0], terms).per_term
        used = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(used, pa.int32()), "documents": pa.array(total[used])})

    return count


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores, equal ones by ascending id."""
    if len(scores) > top:
        least = np.partition(scores, -top)[-top]
        scores, ids = scores[scores >= least], ids[scores >= least]
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def search_row(row: dict, terms: np.ndarray, items: list[tuple[np.ndarray, np.ndarray]], found: list[tuple[np.ndarray, np.ndarray]],
               documents: int, total: int, top: int) -> None:
    """Improve each item's best documents (``found``) by those of one row of the index."""
    postings, ids, lengths = Postings(row, terms), unpack_numbers(row["ids"]), unpack_numbers(row["lengths"]).astype(np.int64)
    m, stratum = np.unique(25 + 75 * lengths * documents // total, return_inverse=True)
    group_stratum = stratum[postings.doc[np.cumsum(postings.sizes) - postings.sizes]]
    impact = 1_000_000_000 * postings.frequency // (1000 * postings.frequency + 8 * m[group_stratum])
    highest = np.zeros((len(terms), len(m)), dtype=np.int64)
    np.maximum.at(highest, (postings.term, group_stratum), impact)
    impact, where = np.repeat(impact, postings.sizes), stratum[postings.doc]
    cuts = np.concatenate([[0], np.cumsum(postings.per_term)])
    members = np.bincount(stratum)

    for number, (own, weights) in enumerate(items):
        bounds = weights @ highest[own]
        order = np.argsort(-bounds, kind="stable")
        reached, start, visit = np.cumsum(members[order]), 0, FIRST_VISIT
        while start < len(order):
            scores, best = found[number]
            least = scores[-1] if len(scores) == top else 1
            if bounds[order[start]] < least:
                break
            stop = max(start + 1, int(np.searchsorted(reached, visit)))
            chosen = np.zeros(len(m), dtype=bool)
            chosen[order[start:stop]] = True
            sums = np.zeros(len(ids), dtype=np.int64)
            for term, weight in zip(own.tolist(), weights.tolist()):
                span = slice(cuts[term], cuts[term + 1])
                visited = chosen[where[span]]
                sums[postings.doc[span][visited]] += weight * impact[span][visited]
            good = np.flatnonzero(sums >= least)
            if len(good):
                found[number] = _best(np.concatenate([scores, sums[good]]), np.concatenate([best, ids[good]]), top)
            start, visit = stop, 4 * reached[stop - 1]


def _search(terms: np.ndarray, items: list[tuple[np.ndarray, np.ndarray]], documents: int, total: int, top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, dtype=np.int64),) * 2] * len(items)
        for batch in batches:
            for at in range(len(batch)):
                search_row(batch.slice(at, 1).to_pylist()[0], terms, items, found, documents, total, top)
        numbers = np.repeat(np.arange(len(items)), [len(scores) for scores, _ in found])
        yield pa.record_batch({"item": pa.array(numbers, pa.int32()), "doc_id": pa.array(np.concatenate([ids for _, ids in found])),
                               "score": pa.array(np.concatenate([scores for scores, _ in found]))})

    return search


def search_index(index: DataFrame, items: DataFrame, *, top: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    A score sums, over the item's terms with repeats, the term's weight times its impact in the
    document. Only scores above 0 count; equal ones rank by ascending doc_id. Repeated item rows are
    searched once; different texts under one id are each ranked. Null texts, texts without terms
    and terms that no document holds find nothing.
    """
    spark = index.sparkSession
    documents, total = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    kind = items.schema[id_col].dataType
    schema = StructType([StructField("item_id", kind), *StructType.fromDDL("rank int, doc_id long, score long").fields])
    results = []
    for group in item_groups(items, id_col, text_col, ITEM_TERMS, len) if documents else ():
        terms = np.unique(np.concatenate([hashes for _, hashes in group]))
        held_by = np.zeros(len(terms), dtype=np.int64)
        for row in index.mapInArrow(_count_documents(terms), "term int, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).collect():
            held_by[row.term] = row.documents  # one row per term of the group
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held_by.tolist()], dtype=np.int64)
        asked = []
        for _, hashes in group:
            own, repeats = np.unique(np.searchsorted(terms, hashes), return_counts=True)
            asked.append((own, weight[own] * repeats))
        best = index.mapInArrow(_search(terms, asked, documents, total, top), "item int, doc_id long, score long")
        ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= top)
        names = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(group)], StructType([StructField("item", LongType()), StructField("item_id", kind)]))
        results.append(ranked.join(F.broadcast(names), "item").select(*schema.names))  # a group holds at most ITEM_TERMS items
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], schema)
