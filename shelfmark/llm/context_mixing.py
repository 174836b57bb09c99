"""Score texts with a language model that mixes context bit predictors.

A token is predicted as a hash code, bit by bit, and then as one word among those
with that code. Each bit has one predictor per context (no context, the shortest of the
last 16 tokens, the previous two tokens), which counts the zeros and ones that followed.
The shortest recent word tells languages and kinds of text apart. A logistic
mixer adds up their log-odds with weights chosen by bit and by how often the last
context was seen. The weights are refined online, batch by batch, with each event's
own count left out, and averaged over all tasks.

Word and context counts grow with the corpus and stay distributed. Texts are read in
runs. A run lists each of its distinct keys once: words by their hash, contexts by theirs
with the code that followed. Equal keys of all runs meet in one task, and each run gets
back what the other runs counted. It knows its own counts, so contexts that no other run
has cost next to nothing. A frequent context has at most one key per code in a run, so it
makes no hot task. Only the weights and the counts per code, whose number is fixed, are
sent to all tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shelfmark.llm.textarrays import mix, slices, words_of
from shelfmark.llm.wordexchange import pack_numbers, unpack_numbers

BITS = 12
ORDERS, LEVELS = 3, 4
RUN_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20  # of text whose keys meet in one bucket
RECENT = 16
END = np.uint64(0xE5D1A2B3C4F59680)
_PRIOR = 0.4
EVENTS = 1 << 16
_CODE_SHIFT = np.uint64(64 - BITS)
_SIZE = np.uint64(63)
_KINDS = 3  # words and two kinds of contexts
_KEYS = "run long, bucket int, data binary, counts binary"
_RUN = "run long, bucket int, data binary, counts binary, ids array<long>, sizes array<long>, lengths array<long>"


def is_held_out(doc_id: int | None) -> bool:
    """Documents set aside from learning: those whose id has remainder 1 by its checksum."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def tokens_of(hashes: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Word hashes that end in the word's size, each text closed by the end token."""
    return np.insert((hashes & ~_SIZE) | np.minimum(sizes, 63).astype(np.uint64), np.cumsum(counts), END)


def context_keys(tokens: np.ndarray, lengths: np.ndarray, context_bits: int) -> list[np.ndarray]:
    """Per token, the key of its shortest recent token and of its previous two, each with the token's own code."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)

    def earlier(values: np.ndarray, steps: int, start: int) -> np.ndarray:
        moved = np.concatenate([np.full(min(steps, len(values)), start, dtype=np.uint64), values[:-steps]])
        return np.where(place >= steps, moved, np.uint64(start))

    one = earlier(tokens, 1, 0)
    two = earlier(one, 1, 0)
    none = (1 << 64) - 1
    shortest, seen = earlier((tokens & _SIZE) << np.uint64(58) | tokens >> np.uint64(6), 1, none), 1
    while seen < RECENT:
        shortest, seen = np.minimum(shortest, earlier(shortest, seen, none)), 2 * seen
    contexts = mix(shortest + np.uint64(5)), mix(two * np.uint64(3) + one + np.uint64(2))
    return [context >> np.uint64(64 - context_bits) << np.uint64(BITS) | tokens >> _CODE_SHIFT for context in contexts]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, np.ndarray, np.ndarray, np.ndarray]]:
    """Number, ids, text sizes, token counts and tokens of a few megabytes of text at a time."""
    from pyspark import TaskContext

    run, parts, held = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        ids = batch.column("doc").to_pylist()
        for low, high, data, offsets in slices(batch.column("text")):
            words = words_of(data, offsets, lower=True)
            lengths = np.diff(words.bounds())
            parts.append((ids[low:high], np.diff(offsets), lengths + 1, tokens_of(words.hashes(), words.ends - words.starts, lengths)))
            held += len(data)
            if held >= RUN_BYTES:
                yield run, sum((p[0] for p in parts), []), *(np.concatenate([p[k] for p in parts]) for k in (1, 2, 3))
                run, parts, held = run + 1, [], 0
    if parts:
        yield run, sum((p[0] for p in parts), []), *(np.concatenate([p[k] for p in parts]) for k in (1, 2, 3))


def _learned(ids: list, lengths: np.ndarray) -> np.ndarray:
    return np.repeat([not is_held_out(d) for d in ids], lengths)


def _smallest(values: np.ndarray) -> bytes:
    return pack_numbers(values.astype(np.min_scalar_type(int(values.max(initial=0)))))


def count_keys(own: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each is learned from."""
    keys, counts = np.unique(own, return_counts=True)
    held_out = np.searchsorted(keys, np.sort(own[~learned]))
    return keys, counts - np.bincount(held_out, minlength=len(keys))


def _pack_sorted(values: np.ndarray) -> bytes:
    return pack_numbers(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(data), dtype=np.uint64)


def key_bits(text_bytes: int) -> tuple[int, int]:
    """Bits that number the buckets, and bits of a context's hash, for a corpus of this size.

    One bucket's distinct keys fit in a task, and different contexts rarely share a key.
    """
    size = (text_bytes // BUCKET_BYTES).bit_length()
    return max(5, size), min(64 - BITS, 36 + size)


def _list_keys(bucket_bits: int, context_bits: int):
    """Each run's distinct keys, in order, with how often they occur in the texts to learn from."""

    def run_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, ids, _, lengths, tokens in _runs(batches):
            learned, rows = _learned(ids, lengths), []
            for kind, own in enumerate([tokens, *context_keys(tokens, lengths, context_bits)]):
                keys, counts = count_keys(own, learned)
                of = (keys >> np.uint64((context_bits + BITS if kind else 64) - bucket_bits)).astype(np.int64)
                cuts = [*np.flatnonzero(np.diff(of, prepend=-1)).tolist(), len(of)]
                for low, high in zip(cuts, cuts[1:]):
                    rows.append((run, int(of[low]) * _KINDS + kind, _pack_sorted(keys[low:high]), _smallest(counts[low:high])))
            yield _record(rows, ["run", "bucket", "data", "counts"], [pa.int64(), pa.int32(), pa.binary(), pa.binary()])

    return run_keys


def _record(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)


def _firsts(keys: np.ndarray, cuts: np.ndarray | None = None) -> np.ndarray:
    """Where runs of equal keys start; ``cuts`` start runs as well."""
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    if cuts is not None:
        new[cuts[cuts < len(keys)]] = True
    return np.flatnonzero(new)


def path_counts(keys: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
    """For sorted distinct context keys: how often the context was followed by a code with the same first ``depth`` bits."""
    first = _firsts(keys >> np.uint64(BITS - depth))
    return np.repeat(np.add.reduceat(counts, first), np.diff(first, append=len(keys)))


def counts_of_others(parts: list[np.ndarray], counts: list[np.ndarray], depths: int) -> list[list[np.ndarray]]:
    """For each part's keys, what the other parts counted, depth by depth.

    ``parts`` are sorted distinct keys. A depth has one number per different start of the
    part's keys, left out where the others have nothing at the depth before.
    """
    stacked, own = np.concatenate(parts), np.concatenate(counts).astype(np.int64)
    starts = np.cumsum([0, *map(len, parts)])
    keys, at = np.unique(stacked, return_inverse=True)
    total = np.bincount(at, weights=own, minlength=len(keys)).astype(np.int64)
    answers = [[] for _ in parts]
    for depth in range(depths + 1):
        first = _firsts(stacked >> np.uint64(depths - depth), starts[:-1])
        everyone = path_counts(keys, total, depth) if depths else total
        others = everyone[at[first]] - np.add.reduceat(own, first)
        cuts = np.searchsorted(first, starts)
        for answer, low, high in zip(answers, cuts, cuts[1:]):
            answer.append(others[low:high])
        known = np.repeat(others > 0, np.diff(first, append=len(stacked)))
        starts = np.concatenate([[0], np.cumsum(known)])[starts]
        stacked, own, at = stacked[known], own[known], at[known]
    return answers


def all_counts(keys: np.ndarray, own: np.ndarray, answers: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Each key's counts over all parts, depth by depth, from its part's own and from what ``counts_of_others`` gave.

    The next depth overwrites the array.
    """
    depths, known = len(answers) - 1, None
    apart = np.zeros(len(keys), dtype=np.int8)  # the depth from which a key differs from the one before
    apart[1:] = depths + 1 - np.frexp(np.minimum(keys[1:] ^ keys[:-1], np.uint64(1 << depths)).astype(np.float32))[1]
    counts, at = own.copy(), np.arange(len(keys))
    for depth, answer in enumerate(answers):
        first = np.flatnonzero(apart <= depth)
        sent = np.ones(len(first), dtype=bool) if known is None else known[first]
        if np.count_nonzero(sent) != len(answer):
            raise RuntimeError("the documents changed between two reads; store them before this step")
        totals, spans = np.add.reduceat(own, first), np.diff(first, append=len(at))
        del first
        totals[sent] += answer.astype(np.int64)
        sent[sent] = answer > 0
        counts[at] = np.repeat(totals, spans)
        del totals
        yield counts
        # A key that is alone from here on, and that no other part has, keeps its own count.
        stay = np.repeat(sent | (spans > 1), spans)
        known = np.repeat(sent, spans)[stay]
        at, own, apart = at[stay], own[stay], apart[stay]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:  # row by row, since a batch can hold many megabytes
        for row in range(batch.num_rows):
            yield tuple(column[row].as_py() for column in batch.columns)


def _merge_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Return to every run what the others counted of its keys."""
    for bucket, rows in groupby(_rows(batches), key=lambda row: row[1]):
        runs, parts, counts = [], [], []
        for run, _, data, own in rows:
            runs.append(run)
            parts.append(_unpack_sorted(data))
            counts.append(unpack_numbers(own))
        made = []
        if bucket % _KINDS == 0:
            keys, at = np.unique(np.concatenate(parts), return_inverse=True)
            total = np.bincount(at, weights=np.concatenate(counts), minlength=len(keys)).astype(np.int64)
            codes, of = np.unique(keys[total > 0] >> _CODE_SHIFT, return_inverse=True)
            sums = [codes.astype(np.int64), np.bincount(of, minlength=len(codes)), np.bincount(of, weights=total[total > 0], minlength=len(codes)).astype(np.int64)]
            made.append((-1 - bucket, bucket, pack_numbers(np.concatenate(sums)), None))
        for run, answer in zip(runs, counts_of_others(parts, counts, BITS if bucket % _KINDS else 0)):
            made.append((run, bucket, _smallest(np.concatenate(answer)), _smallest(np.array(list(map(len, answer))))))
        yield _record(made, ["run", "bucket", "data", "counts"], [pa.int64(), pa.int32(), pa.binary(), pa.binary()])


_LISTS = [pa.list_(pa.int64())] * 3


def _list_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run's texts as numbers of its distinct words."""
    for run, ids, sizes, lengths, tokens in _runs(batches):
        words, numbers = np.unique(tokens, return_inverse=True)
        yield _record([(run, -1, _smallest(numbers), _pack_sorted(words), ids, sizes, lengths)],
                      ["run", "bucket", "data", "counts", "ids", "sizes", "lengths"], [pa.int64(), pa.int32(), pa.binary(), pa.binary(), *_LISTS])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Run, list]]:
    """Each run with the others' counts of its keys, and the weights beside its texts."""
    for run, rows in groupby(_rows(batches), key=lambda row: row[0]):
        if run >= 0:
            _, first, numbers, words, ids, sizes, lengths, codes, *weights = next(rows)
            if first != -1:
                raise RuntimeError("the documents changed between two reads; store them before this step")
            parts = [[] for _ in range(_KINDS)]
            for _, bucket, data, cuts, *_ in rows:
                parts[bucket % _KINDS].append(np.split(unpack_numbers(data), np.cumsum(unpack_numbers(cuts), dtype=np.int64)[:-1]))
            answers = [[np.concatenate(depth) for depth in zip(*part)] for part in parts]
            del parts
            yield Run(ids, sizes, np.array(lengths), unpack_numbers(numbers), _unpack_sorted(words), answers, codes), *weights


class Run:
    """A run's tokens with the counts of their words and contexts."""

    def __init__(self, ids: list, sizes: list, lengths: np.ndarray, numbers: np.ndarray, words: np.ndarray, answers: list[list[np.ndarray]], codes: list[dict]):
        self.ids, self.sizes, self.lengths = ids, sizes, lengths
        self.starts = np.cumsum(lengths) - lengths
        self.learned = _learned(ids, lengths)
        self.known, self.total = np.zeros((2, 1 << BITS), dtype=np.int64)
        for code in codes:
            self.known[code["code"]], self.total[code["code"]] = code["known"], code["total"]
        self.words, self.numbers, self.answers = words, numbers, answers[1:]
        own = np.bincount(numbers.astype(np.intp), weights=self.learned, minlength=len(words)).astype(np.int64)
        self.counts = next(all_counts(words, own, answers[0])).astype(float)  # of each distinct word

    def odds(self, rows: np.ndarray, left_out: int, context_bits: int) -> Iterator[Bit]:
        """Bit by bit, the log-odds for the bit that came in ``rows``, with ``left_out`` events of each token's own not counted."""
        (short, self.short_keys), (keys, of) = (np.unique(own, return_inverse=True) for own in context_keys(self.words[self.numbers], self.lengths, context_bits))
        every_code, codes = np.arange(1 << BITS, dtype=np.uint64), (short & np.uint64((1 << BITS) - 1)).astype(np.intp)
        orders = [(path_counts(every_code, self.total, depth) for depth in range(BITS + 1))]
        for distinct, places, answer in ((short, self.short_keys, self.answers[0]), (keys, of, self.answers[1])):
            orders.append(all_counts(distinct, np.bincount(places, weights=self.learned, minlength=len(distinct)).astype(np.int64), answer))
        before = [next(counts).copy() for counts in orders[:-1]]
        shared, at, of, own = np.arange(len(rows)), self.short_keys[rows], of[rows], self.learned[rows]
        seen = next(orders[-1]).take(of)
        for _ in range(BITS):
            stay = seen > own
            alone = shared[~stay]
            shared, at, of, own, seen = (values[stay] for values in (shared, at, of, own, seen))
            same, last = [next(counts).copy() for counts in orders[:-1]], next(orders[-1]).take(of)
            one, two = (_log_odds(b, s, left_out) for b, s in zip(before, same))
            before = same
            yield Bit(np.stack([one.take(codes), two]), alone, shared, at, _log_odds(seen, last, left_out), _level(seen - left_out).astype(np.intp))
            seen = last


class Bit(NamedTuple):
    """One bit of some tokens. Where nobody else has come this far in the last context, its odds are known already."""

    odds: np.ndarray  # of the first two orders, for each distinct key of the shortest recent word
    alone: np.ndarray  # tokens that have left ``shared`` since the bit before
    shared: np.ndarray  # tokens whose last context others have counted too, in order
    at: np.ndarray  # their keys of the shortest recent word
    last: np.ndarray  # their odds in the last context
    gates: np.ndarray


def _log_odds(before: np.ndarray, same: np.ndarray, left_out: int) -> np.ndarray:
    return np.log((np.maximum(same - left_out, 0) + _PRIOR) / (before - same + _PRIOR)).astype(np.float32)


def _level(seen: np.ndarray) -> np.ndarray:
    """Gate by how often the last context was seen: never, once, a few times, often."""
    return (seen > 0).view(np.int8) + (seen > 1).view(np.int8) + (seen > 8).view(np.int8)


def _improve(weights: np.ndarray, x: np.ndarray, times: np.ndarray | float = 1.0) -> None:
    """Half a Newton step towards the bits that came; column i of ``x`` has happened ``times[i]`` times."""
    p = 1 / (1 + np.exp(-np.clip(weights @ x, -20, 20)))
    curve = (x * (times * p * (1 - p))) @ x.T + np.eye(len(x))
    weights += 0.5 * np.clip(np.linalg.solve(curve, x @ (times * (1 - p))), -0.5, 0.5)


def _refine(context_bits: int):
    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = np.full((BITS, LEVELS, ORDERS), 1.0 / ORDERS), 0
        for run, *_ in _joined(batches):
            learned = np.flatnonzero(run.learned)
            starts = np.arange(0, len(learned) + EVENTS, EVENTS)
            # Tokens alone in their last context differ by their other key only, so equal ones are added up.
            groups = None
            for bit, (odds, alone, shared, at, last, gates) in enumerate(run.odds(learned, 1, context_bits)):
                if groups is None:
                    keys = run.short_keys[learned]
                    groups = [np.unique(keys[low: low + EVENTS], return_inverse=True) for low in starts[:-1]]
                    times = [np.zeros(len(distinct)) for distinct, _ in groups]
                left, cuts = np.searchsorted(alone, starts), np.searchsorted(shared, starts)
                for n, (distinct, places) in enumerate(groups):
                    times[n] += np.bincount(places[alone[left[n]: left[n + 1]] - starts[n]], minlength=len(distinct))
                    if times[n].any():
                        _improve(weights[bit, 0, :-1], odds.take(distinct, axis=1).astype(float), times[n])
                    part = slice(cuts[n], cuts[n + 1])
                    for gate in range(1, LEVELS):
                        chosen = np.flatnonzero(gates[part] == gate)
                        if len(chosen):
                            keys_of = at[part][chosen]
                            _improve(weights[bit, gate], np.stack([odds[0].take(keys_of), odds[1].take(keys_of), last[part][chosen]]).astype(float))
            seen += len(learned)
            del run  # before the next one is read
        if seen:
            yield pa.record_batch({"at": pa.array(np.arange(weights.size), pa.int32()), "weight": pa.array(weights.ravel() * seen),
                                   "seen": pa.array(np.full(weights.size, float(seen)))})

    return refine


def _log_chance(odds: np.ndarray) -> np.ndarray:
    return np.minimum(odds, 0) - np.log1p(np.exp(-np.abs(odds)))


def _score(context_bits: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, learned in _joined(batches):
            weights = np.full(BITS * LEVELS * ORDERS, 1 / ORDERS)
            for weight in learned:
                weights[weight["at"]] = weight["weight"]
            train_tokens, distinct = float(run.total.sum()), float(run.known.sum())
            codes = (run.words >> _CODE_SHIFT).astype(np.intp)
            natural = np.log((run.counts + 0.5) / (run.total + 0.5 * (run.known + 1))[codes])[run.numbers]
            # A token alone in its last context has seen nothing there, or only itself. The rest of its bits depend on its other key.
            own, rest = run.learned.astype(np.intp), 0.0
            alone_odds = _log_odds(np.arange(2), np.arange(2), 0)
            for (odds, alone, shared, at, last, levels), gates in zip(run.odds(np.arange(len(own)), 0, context_bits), weights.reshape(BITS, LEVELS, ORDERS)):
                keys = run.short_keys
                sums = gates[:, :-1] @ odds
                if np.ndim(rest):
                    natural[alone] -= rest[own[alone], keys[alone]]
                natural[shared] += _log_chance(sums.ravel().take(levels * sums.shape[1] + at) + gates[:, -1].take(levels) * last)
                rest = rest + _log_chance(sums[:2] + (gates[:2, -1] * alone_odds)[:, None])
            settled = np.ones(len(own), dtype=bool)
            settled[shared] = False
            settled = np.flatnonzero(settled)
            natural[settled] += rest[own[settled], keys[settled]]
            scores = np.add.reduceat(natural, run.starts) / np.log(10)
            base = np.add.reduceat(np.log10((run.counts + 0.5) / (train_tokens + 0.5 * (distinct + 1)))[run.numbers], run.starts)
            yield pa.record_batch({
                "doc_id": pa.array(run.ids, pa.int64()), "held_out": pa.array([is_held_out(d) for d in run.ids]), "n_tokens": pa.array(run.lengths),
                "n_known": pa.array(np.add.reduceat((run.counts > 0).astype(np.int64)[run.numbers], run.starts)),
                "train_tokens": pa.array(np.full(len(run.ids), int(train_tokens))), "base_score": pa.array(base), "score": pa.array(scores),
                "bits_per_byte": pa.array(-scores * np.log2(10) / np.maximum(np.array(run.sizes), 1))})

    return score


def _code_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words and tokens by code, from the rows that hold them for a bucket of words."""
    for batch in batches:
        for data in batch.column("data").filter(pc.less(batch.column("run"), 0)).to_pylist():
            codes, known, total = unpack_numbers(data).reshape(3, -1)
            yield pa.record_batch({"code": pa.array(codes), "known": pa.array(known), "total": pa.array(total)})


def _beside_texts(runs: DataFrame, model: DataFrame) -> DataFrame:
    """Each run in order, with the only row of ``model`` beside its texts."""
    values = [F.when(F.col("bucket") == -1, F.col(name)).alias(name) for name in model.columns]
    return runs.crossJoin(F.broadcast(model)).select(*runs.columns, *values).sortWithinPartitions("run", "bucket")


def score_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text under a model learned from four fifths of the documents.

    Tokens are the words of a text, A-Z lower-cased, and one end. Returns per document:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (add-half unigram), ``score`` (the mixed model) and ``bits_per_byte``.

    A null or empty text is only the end token. Rows with a null id are learned from.
    Repeated rows each count. Only the id and text columns are read. An empty table gives
    an empty result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    # Partitions can be of any size, so their number says little about the text.
    text_bytes = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits, context_bits = key_bits(text_bytes)
    listed = source.mapInArrow(_list_keys(bucket_bits, context_bits), _KEYS).repartition("bucket").sortWithinPartitions("bucket")
    counted = listed.mapInArrow(_merge_keys, _KEYS)
    # The shuffled runs are read three times in one query, which saves storing them once more.
    # With two partitions for each full run, few tasks receive more than two runs, which Arrow hands over in one batch.
    runs = source.mapInArrow(_list_texts, _RUN).unionByName(counted, allowMissingColumns=True).repartition(1 + 2 * (text_bytes // RUN_BYTES), "run")
    sums = runs.mapInArrow(_code_sums, "code long, known long, total long").groupBy("code").agg(F.sum("known").alias("known"), F.sum("total").alias("total"))
    codes = sums.agg(F.collect_list(F.struct("code", "known", "total")).alias("codes"))  # one entry per code
    refined = _beside_texts(runs, codes).mapInArrow(_refine(context_bits), "at int, weight double, seen double")
    weights = refined.groupBy("at").agg((F.sum("weight") / F.sum("seen")).alias("weight")).agg(F.collect_list(F.struct("at", "weight")).alias("weights"))
    return _beside_texts(runs, codes.crossJoin(weights)).mapInArrow(
        _score(context_bits), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                              "base_score double, score double, bits_per_byte double")
