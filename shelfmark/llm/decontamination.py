"""Find passages of benchmark items in documents by a prefix-filtered join of word shingles.

Every run of ten consecutive words of an item is a window; an item of fewer words is one
window. A document holds a window only if it holds all of the window's three-word shingles.
So the shingles that items use are counted over all documents, each window's shingles are
ordered by rarity, and the first of them, the necessary prefix, is looked up in the documents.
An occurrence leads to a candidate place for the window. The place must lie within the text
(bounds on length and position), and then all its words are compared.

Documents are read twice and never shuffled. Windows travel with the tasks in groups of
bounded size; more items than one group holds are worked through group by group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfmark.llm.terms import item_groups, ranges, terms_of
from shelfmark.llm.textarrays import Words, slices, windows

SHINGLE = 3
WINDOWS_AT_ONCE = 1 << 18
CANDIDATES_AT_ONCE = 1 << 20
_FILTER = np.uint64((1 << 20) - 1)
_RUNS = "array<struct<first: int, words: int>>"


class Lookup:
    """Finds which of many hashes belong to a small set."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.possible = np.zeros(int(_FILTER) + 1, dtype=bool)
        self.possible[(self.keys & _FILTER).astype(np.int64)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes in the set, and their numbers in it."""
        at = np.flatnonzero(self.possible[(hashes & _FILTER).astype(np.int64)])
        number = np.minimum(np.searchsorted(self.keys, hashes[at]), max(len(self.keys) - 1, 0))
        same = self.keys[number] == hashes[at] if len(self.keys) else np.zeros(0, dtype=bool)
        return at[same], number[same]


class ItemWindows:
    """The distinct windows of some items, with the shingles each consists of."""

    def __init__(self, items: list[np.ndarray], size: int):
        rows, owners = [np.zeros((0, size), dtype=np.uint64)], [np.zeros((0, 2), dtype=np.int64)]
        for item, hashes in enumerate(items):
            width = min(size, len(hashes))
            own = np.zeros((len(hashes) - width + 1, size), dtype=np.uint64)
            own[:, :width] = np.lib.stride_tricks.sliding_window_view(hashes, width)
            rows.append(own)
            owners.append(np.column_stack([np.full(len(own), item), np.full(len(own), width)]))
        owners = np.concatenate(owners)
        self.words, first, window = np.unique(np.concatenate(rows), axis=0, return_index=True, return_inverse=True)
        self.sizes = owners[first, 1]
        #: Pairs of a window and an item that has it, ordered by window.
        self.owners = np.unique(np.column_stack([window.ravel(), owners[:, 0]]), axis=0)
        # Shingles of each window: its number, the shingle's length, its place in the window and its hash.
        found = [np.zeros((0, 4), dtype=np.int64)]
        for width in np.unique(self.sizes).tolist():
            of, length = np.flatnonzero(self.sizes == width), min(SHINGLE, width)
            for place in range(width - length + 1):
                found.append(np.column_stack([of, np.full(len(of), length), np.full(len(of), place), _shingle(self.words[of, place: place + length]).view(np.int64)]))
        self.shingles = np.concatenate(found)

    def lookups(self) -> dict[int, Lookup]:
        return {length: Lookup(self.shingles[self.shingles[:, 1] == length, 3].view(np.uint64)) for length in np.unique(self.shingles[:, 1]).tolist()}


def _shingle(words: np.ndarray) -> np.ndarray:
    """The hash of each row of words, as ``windows`` gives it for a text."""
    rows, length = words.shape
    offsets = np.arange(rows + 1)
    return windows(Words(offsets, offsets, offsets, offsets, np.repeat(np.arange(rows), length)), np.ascontiguousarray(words).ravel(), length)[1]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    for batch in batches:
        for low, high, data, offsets in slices(batch.column("text")):
            words = terms_of(data, offsets)
            yield batch.slice(low, high - low), words, words.hashes()


def _count_shingles(lookups: dict[int, Lookup]):
    """How often each shingle of the items occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {length: np.zeros(len(lookup.keys), dtype=np.int64) for length, lookup in lookups.items()}
        for _, words, hashes in _texts(batches):
            for length, lookup in lookups.items():
                totals[length] += np.bincount(lookup(windows(words, hashes, length)[1])[1], minlength=len(lookup.keys))
        for length, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.record_batch({"length": pa.array(np.full(len(used), length), pa.int32()), "number": pa.array(used, pa.int32()), "times": pa.array(total[used])})

    return count


class Prefixes:
    """Each window's rarest shingle, and where in the window it stands."""

    def __init__(self, items: ItemWindows, lookups: dict[int, Lookup], times: dict[tuple[int, int], int]):
        window, length, place, shingle = items.shingles.T
        rarity = np.zeros(len(window), dtype=np.int64)
        for size, lookup in lookups.items():
            own = length == size
            counts = np.array([times.get((size, n), 0) for n in range(len(lookup.keys))], dtype=np.int64)
            rarity[own] = counts[np.searchsorted(lookup.keys, shingle[own].view(np.uint64))]
        order = np.lexsort((place, shingle, rarity, window))
        rarest = order[np.flatnonzero(np.diff(window[order], prepend=-1))]
        rarest = rarest[rarity[rarest] > 0]  # a window with a shingle that no document has occurs nowhere
        self.by_length = {}
        for size in np.unique(length[rarest]).tolist():
            own = rarest[length[rarest] == size]
            own = own[np.argsort(shingle[own].view(np.uint64), kind="stable")]
            lookup = Lookup(shingle[own].view(np.uint64))
            cuts = np.searchsorted(shingle[own].view(np.uint64), lookup.keys)
            self.by_length[size] = lookup, cuts, np.diff(cuts, append=len(own)), window[own], place[own]


def occurrences(words: Words, hashes: np.ndarray, items: ItemWindows, prefixes: Prefixes) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every place where a window occurs within one text."""
    bounds, starts, found = words.bounds(), [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for size, (lookup, cuts, counts, window, place) in prefixes.by_length.items():
        at, shingles = windows(words, hashes, size)
        hit, number = lookup(shingles)
        reached = np.cumsum(counts[number])
        low = 0
        while low < len(hit):  # a frequent shingle leads to many candidates; take some at a time
            high = max(low + 1, int(np.searchsorted(reached, (reached[low - 1] if low else 0) + CANDIDATES_AT_ONCE, side="right")))
            own = counts[number[low:high]]
            entry = ranges(cuts[number[low:high]], own)
            start, of, text = np.repeat(at[hit[low:high]], own) - place[entry], window[entry], np.repeat(words.text[at[hit[low:high]]], own)
            inside = (start >= bounds[text]) & (start + items.sizes[of] <= bounds[text + 1])
            start, of = start[inside], of[inside]
            for k in range(items.words.shape[1]):
                longer = items.sizes[of] > k
                same = ~longer
                same[longer] = hashes[start[longer] + k] == items.words[of[longer], k]
                start, of = start[same], of[same]
            starts.append(start)
            found.append(of)
            low = high
    return np.concatenate(starts), np.concatenate(found)


def _mark(items: ItemWindows, prefixes: Prefixes, item_ids: pa.Array):
    """Add each text's occurrences to those found for earlier groups of items."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, hashes in _texts(batches):
            bounds = words.bounds()
            start, window = occurrences(words, hashes, items, prefixes)
            change = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + items.sizes[window], -1)
            for text, spans in enumerate(rows.column("spans").to_pylist()):
                for span in spans:
                    change[bounds[text] + span["first"]] += 1
                    change[bounds[text] + span["first"] + span["words"]] -= 1
            hit = np.flatnonzero(np.cumsum(change[:-1]))
            run = np.flatnonzero((np.diff(hit, prepend=-2) > 1) | (np.diff(words.text[hit], prepend=-1) > 0))
            first = hit[run]
            spans = pa.StructArray.from_arrays([pa.array(first - bounds[words.text[first]], pa.int32()), pa.array(np.diff(run, append=len(hit)), pa.int32())],
                                               names=["first", "words"])
            low, high = np.searchsorted(items.owners[:, 0], window), np.searchsorted(items.owners[:, 0], window, side="right")
            pairs = np.unique(np.column_stack([np.repeat(words.text[start], high - low), items.owners[ranges(low, high - low), 1]]), axis=0)
            texts = np.arange(words.texts + 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc"), rows.column("text"), pa.array(np.diff(bounds)), pa.array(np.bincount(words.text[hit], minlength=words.texts)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(words.text[first], texts), pa.int32()), spans), rows.column("items"),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[:, 0], texts), pa.int32()), item_ids.take(pa.array(pairs[:, 1])))],
                names=["doc", "text", "n_words", "n_hit", "spans", "items", "more"])

    return mark


def find_passages(docs: DataFrame, items: DataFrame, *, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where documents hold passages of items.

    Returns per document: ``doc_id``, ``n_words``, ``n_hit`` (its words within any occurrence of a
    window), ``spans`` (those words as runs: the first word's number from 0, and how many) and
    ``items`` (distinct ids of the items with occurring windows).

    Null texts have no words; items without words occur nowhere. Repeated documents are each
    reported, null ids pass through, and repeated item rows count once. An item with a null id
    marks words but is not listed. Only the named columns are read. An empty table gives an empty
    result.
    """
    listed = f"array<{items.schema[item_id_col].dataType.simpleString()}>"
    kinds = {"doc": "long", "text": "string", "n_words": "long", "n_hit": "long", "spans": _RUNS, "items": listed, "more": listed}
    found = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"), F.array().cast(_RUNS).alias("spans"), F.array().cast(listed).alias("items"))
    texts = found.select("text")
    groups = item_groups(items, item_id_col, item_text_col, WINDOWS_AT_ONCE, len)
    for group in chain([next(groups, [])], groups):  # without items, words are still counted
        own = ItemWindows([hashes for _, hashes in group], window)
        lookups = own.lookups()
        counted = texts.mapInArrow(_count_shingles(lookups), "length int, number int, times long").groupBy("length", "number").agg(F.sum("times").alias("times"))
        times = {(row.length, row.number): row.times for row in counted.collect()}  # at most one row per shingle of the group
        ids = pa.array([item_id for item_id, _ in group], to_arrow_type(items.schema[item_id_col].dataType))
        marked = found.mapInArrow(_mark(own, Prefixes(own, lookups, times), ids), ", ".join(f"{name} {kind}" for name, kind in kinds.items()))
        found = marked.withColumn("items", F.array_union("items", F.array_compact("more"))).drop("more")
    return found.select(F.col("doc").alias("doc_id"), "n_words", "n_hit", "spans", "items")
