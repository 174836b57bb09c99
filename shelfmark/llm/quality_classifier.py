"""Tell good documents from bad by co-training two views of them.

One classifier sees a document's text, the other what is known about it: language,
source and size. Each is fitted on labelled documents. Then, round by round, each labels
those unlabelled documents that it is confident about, and the other learns from them.
Labelled documents kept out of the fit calibrate both views and weigh them against each
other. The combined classifier scores every document.
"""

from __future__ import annotations

import copy
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from shelfmark.llm.columns import NumberedColumns
from shelfmark.llm.quality_rules import Measures
from shelfmark.llm.textarrays import slices
from shelfmark.session import run_dir

WORD_BUCKETS, NAME_BUCKETS = 128, 32


def text_view(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of character classes, symbols, repeats and hashed words, and the words' mean length."""
    m = Measures(data, offsets)
    chars, words = np.maximum(m.classes.sum(axis=1), 1), np.maximum(m.words, 1)
    counts = np.bincount(m.word_text * WORD_BUCKETS + m.buckets % WORD_BUCKETS, minlength=len(m.words) * WORD_BUCKETS)
    return np.column_stack([m.classes / chars[:, None], m.symbols / words, m.repeated / words, m.word_chars / words / 10,
                            np.log1p(m.words) / 10, np.sqrt(counts.reshape(-1, WORD_BUCKETS) / words[:, None])])


def metadata_view(langs: list, sources: list, sizes: np.ndarray) -> np.ndarray:
    """Hashed language and source names and the size on a log scale."""
    out = np.zeros((len(langs), 2 * NAME_BUCKETS + 1))
    for at, names in enumerate((langs, sources)):
        place = [zlib.crc32(str(name).encode()) % NAME_BUCKETS + at * NAME_BUCKETS for name in names]
        out[np.arange(len(place)), place] = 1
    out[:, -1] = np.log1p(np.maximum(sizes, 0)) / 10
    return out


COLUMNS = ("text", "lang", "source")


def _views(batch: pa.RecordBatch, columns: tuple[str, str, str] = COLUMNS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    text, lang, source = columns
    for low, high, data, offsets in slices(batch.column(text)):
        part = batch.slice(low, high - low)
        yield low, high, text_view(data, offsets), metadata_view(part.column(lang).to_pylist(), part.column(source).to_pylist(), np.diff(offsets))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, *views in _views(batch):
            packed = [pa.array([r.astype("<f4").tobytes() for r in view], pa.binary()) for view in views]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, high - low), *packed], names=["doc_id", "text_view", "metadata_view"])


def _unpack(column: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype="<f4").reshape(len(column), -1).astype(float)


class Logistic:
    """Ridge-penalised logistic regression on standardised columns, fitted by Newton steps."""

    def __init__(self, x: np.ndarray, y: np.ndarray, penalty: float = 3.0):
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        self.ridge = np.full(x.shape[1] + 1, penalty)
        self.ridge[-1] = 1e-3
        self.weights = np.zeros(x.shape[1] + 1)
        for _ in range(25):
            if np.abs(self.step(self.sums(x, y))).max() < 1e-6:
                break

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """What a Newton step needs to know of some rows: curvature, and the slope as the last column."""
        z = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
        return np.column_stack([(z * (p * (1 - p))[:, None]).T @ z, z.T @ (y - p)])

    def step(self, sums: np.ndarray) -> np.ndarray:
        step = np.linalg.solve(sums[:, :-1] + np.diag(self.ridge), sums[:, -1] - self.ridge * self.weights)
        self.weights = self.weights + step
        return step

    def odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -15, 15)


def probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


class CoTrained:
    """Two classifiers that teach each other, and the model that weighs their calibrated odds."""

    def __init__(self, views: list[np.ndarray], y: np.ndarray):
        held = np.arange(len(y)) % 4 == 3
        self.fit, self.fit_y = [v[~held] for v in views], y[~held]
        self.held, self.held_y = [v[held] for v in views], y[held]
        self.models = [Logistic(v, self.fit_y) for v in self.fit]
        self.calibrate()

    def to_send(self) -> CoTrained:
        """The model without the documents it was fitted on, for use in tasks."""
        sent = copy.copy(self)
        sent.fit = sent.fit_y = sent.held = sent.held_y = None
        return sent

    def calibrate(self) -> None:
        self.calibrations = [Logistic(m.odds(v)[:, None], self.held_y, 0.1) for m, v in zip(self.models, self.held)]
        self.combined = Logistic(np.column_stack([self.odds(k, v) for k, v in enumerate(self.held)]), self.held_y, 0.1)

    def learn(self, students: list[Logistic]) -> None:
        """Take over the students that know the held-out labels better than the present models do."""
        before, losses = self.models, self.losses()
        self.models = students
        self.calibrate()
        self.models = [new if now < then else old for old, new, then, now in zip(before, students, losses, self.losses())]
        self.calibrate()

    def losses(self) -> list[float]:
        """Per view, how unlikely it finds the held-out labels."""
        return [float(np.logaddexp(0, np.where(self.held_y > 0.5, -1, 1) * self.odds(k, v)).mean()) for k, v in enumerate(self.held)]

    def odds(self, view: int, x: np.ndarray) -> np.ndarray:
        return self.calibrations[view].odds(self.models[view].odds(x)[:, None])

    def __call__(self, views: list[np.ndarray]) -> np.ndarray:
        """Probability that each document is good."""
        return probability(self.combined.odds(np.column_stack([self.odds(k, v) for k, v in enumerate(views)])))


def _lessons(teachers: CoTrained, students: list[Logistic], confident: float):
    """Per view, the sums of all documents that the other view is confident about, and their number."""

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(s.weights), len(s.weights) + 1)) for s in students]
        seen = np.zeros(2)
        for batch in batches:
            views = [_unpack(batch.column(name).to_pylist()) for name in ("text_view", "metadata_view")]
            for student, teacher in ((0, 1), (1, 0)):
                p = probability(teachers.odds(teacher, views[teacher]))
                sure = (p >= confident) | (p <= 1 - confident)
                sums[student] += students[student].sums(views[student][sure], (p[sure] > 0.5).astype(float))
                seen[student] += sure.sum()
        yield _packed(np.concatenate([seen, *(s.ravel() for s in sums)]))

    return teach


def _packed(sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"sums": pa.array([sums.tobytes()], pa.binary())})


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for data in batch.column("sums").to_pylist():
            total = np.frombuffer(data) + (0 if total is None else total)
    if total is not None:
        yield _packed(total)


def _total(parts: DataFrame, tasks: int) -> np.ndarray:
    """Add up one row of sums per task, at most 64 of them at a place."""
    while tasks > 64:
        tasks = -(-tasks // 64)
        parts = parts.repartition(tasks).mapInArrow(_add, "sums binary")
    return sum(np.frombuffer(row.sums) for row in parts.collect())


def train(docs: DataFrame, labels: DataFrame, *, sample: int = 20_000, rounds: int = 2, steps: int = 6, confident: float = 0.98, trust: float = 0.2) -> CoTrained | None:
    """Fit the two views on at most ``sample`` labelled documents, picked by a hash of their id, then let them teach each other.

    In each of ``rounds`` rounds, each view labels all other documents that it is confident about,
    whatever their number, and the other takes ``steps`` Newton steps on them and the labelled ones.
    A view that then knows the held-out labelled documents less well keeps its earlier weights.
    Together they weigh at most ``trust`` times as much as the labelled ones. Returns None when the labelled sample lacks
    good or bad documents.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "quality-views")
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    picked = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))  # at most ``sample`` rows
    kind = "doc_id long, text_view binary, metadata_view binary"
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), *COLUMNS).mapInArrow(_features, kind).write.parquet(path)
    stored = spark.read.schema(kind).parquet(path)
    rows = stored.join(picked, "doc_id").toPandas()
    y = rows["quality"].to_numpy(dtype=float)
    if min((y == 0).sum(), (y == 1).sum()) < 8:
        return None
    # Equal views side by side, so that the held-out part does not depend on how tasks finished.
    rows = rows.iloc[np.argsort([zlib.crc32(v) for v in rows["text_view"]], kind="stable")]
    model = CoTrained([_unpack(list(rows[c])) for c in ("text_view", "metadata_view")], rows["quality"].to_numpy(dtype=float))
    others = stored.join(picked, "doc_id", "left_anti").select("text_view", "metadata_view")
    tasks = others.rdd.getNumPartitions()
    for _ in range(rounds):
        students = copy.deepcopy(model.models)
        for student in students:
            student.weights = np.zeros_like(student.weights)  # Newton steps are safe from here, but not from weights that new labels contradict
        for _ in range(steps):
            lessons = _total(others.mapInArrow(_lessons(model.to_send(), students, confident), "sums binary"), tasks)
            seen, at = lessons[:2], 2
            for k, student in enumerate(students):
                size = len(student.weights)
                own = lessons[at: at + size * (size + 1)].reshape(size, size + 1)
                student.step(student.sums(model.fit[k], model.fit_y) + own * min(1, trust * len(model.fit_y) / max(seen[k], 1)))
                at += size * (size + 1)
        model.learn(students)
    return model


def classify_documents(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.5, **training) -> DataFrame:
    """``docs`` with the probability that each is good (``quality_probability``) and ``kept``.

    ``docs`` has doc_id, text, lang and source; ``labels`` has doc_id and quality (1 good,
    0 bad). Nulls in text, lang or source are values of their own. Rows with a null id are
    scored but not learned from; an id labelled twice counts as bad if either label is.
    Without enough labels of both kinds, every document is kept with a null probability.
    Input columns named like the two results are replaced; all others pass through. An
    empty table gives an empty result.
    """
    model = train(docs, labels, **training)
    table = NumberedColumns(docs, ["quality_probability", "kept"])
    if model is None:
        return table.restore(table.frame.withColumns({"quality_probability": F.lit(None).cast("double"), "kept": F.lit(True)}))
    model = model.to_send()
    columns = tuple(table[name] for name in COLUMNS)
    schema = StructType([*table.frame.schema.fields, StructField("quality_probability", DoubleType()), StructField("kept", BooleanType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, *views in _views(batch, columns):
                p = model(views)
                yield pa.RecordBatch.from_arrays([*batch.slice(low, high - low).columns, pa.array(p), pa.array(p >= threshold)], names=schema.names)

    return table.restore(table.frame.mapInArrow(score, schema))
