"""Document quality learnt from preferences.

Every labelled good document is preferred to every labelled bad one. A Bradley-Terry
model gives each document a worth, linear in a few measures of its text, such that the
chance of being preferred is the logistic function of the difference in worth. The
worth at the quantile that parts the labelled documents in the ratio of their labels is
the threshold: a document's score is its chance against a document just there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.staging import staged
from cartlens.llm.text import flat_bytes, offsets, split_words, text_slices

# Documents are compared on so many equal steps of worth; one between two steps counts
# partly on each. They reach eight standard deviations to both sides; the few beyond count at the ends.
STEPS = 1024
RIDGE = 1e-3

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KINDS = [
    LETTERS.encode(),
    LETTERS.lower().encode(),
    b"0123456789",
    b" \t\n\v\f\r",
    b".,;:'\"-()",
    b"?!",
    b"#$%&*+/<=>@[\\]^_`{|}~",
]


def measures(texts: pa.Array) -> np.ndarray:
    """A row of measures for each text, which don't depend on its language: shares of
    kinds of characters, word length, variety and repetition of words, and length."""
    data, starts = flat_bytes(texts)
    size = np.maximum(np.diff(starts), 1)
    columns = []
    for kind in KINDS:
        table = np.zeros(256, bool)
        table[list(kind)] = True
        columns.append(np.diff(offsets(table[data])[starts]) / size)
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    codes, bounds, n = coded.indices.to_numpy(), offsets(counts), np.maximum(counts, 1)
    again = np.concatenate((codes[1:] == codes[:-1], [False]))[: len(codes)]
    # a word whose last character is neither a letter, a digit nor usual punctuation
    odd = pc.match_substring_regex(coded.dictionary, r"[^\pL\pN.,;:?!'\")\-]$").to_numpy(zero_copy_only=False)
    variety, most = np.ones(len(counts)), np.zeros(len(counts))
    for k in np.flatnonzero(counts):
        times = np.unique(codes[bounds[k] : bounds[k + 1]], return_counts=True)[1]
        # long texts repeat common words anyway: the root makes lengths comparable
        variety[k], most[k] = min(1.0, len(times) / (3 * counts[k] ** 0.75)), times.max() / counts[k]
    columns += [
        np.diff(offsets(again)[bounds]) / n,
        np.diff(offsets(odd.astype(bool)[codes] if len(codes) else np.zeros(0, bool))[bounds]) / n,
        variety,
        most,
        np.minimum(size / n, 40) / 40,
    ]
    # roots tell a small share from none
    return np.column_stack([*columns, *(np.sqrt(c) for c in columns), np.log1p(counts) / 10])


WIDTH = measures(pa.array([""])).shape[1]


@dataclass(frozen=True)
class QualityModel:
    """Centre and scale of the measures, their weights, and the threshold worth."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        worth = np.clip((measures(texts) - self.centre) / self.scale, -8, 8) @ self.weights
        return 1 / (1 + np.exp(-np.clip(worth - self.threshold, -30, 30)))


def _total(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(x, good)`` over all batches of ``rows`` (x, good). Each task adds up
    its own; only these sums, whose size doesn't depend on the number of rows, are collected."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
                new = part(x, batch.column("good").to_numpy())
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tobytes()])], ["total"])

    shape = part(np.zeros((0, WIDTH)), np.zeros(0, np.int32)).shape
    return sum((np.frombuffer(r.total).reshape(shape) for r in rows.mapInArrow(added, "total binary").toLocalIterator()), np.zeros(shape))


def fit_preferences(rows: DataFrame) -> QualityModel:
    """The model for measured documents: ``rows`` (x, good 0 or 1). With labels of one kind
    only there is nothing to prefer, and every score is 0.5.

    All pairs of a good and a bad document count. Their number is never a matter of work:
    the chance of a preference depends on the difference in worth alone, so it is worked out
    once for each two steps of worth, and weighted with the documents on them.
    """
    n, bad, first = _total(rows, lambda x, good: np.vstack((np.full(WIDTH, len(x)), np.full(WIDTH, (good == 0).sum()), x.sum(0))))
    centre, scale, weights = np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH)
    documents, share_bad = n[0], bad[0] / max(n[0], 1)
    if share_bad in (0, 1):
        return QualityModel(centre, scale, weights, 0.0)
    centre = first / documents
    products = _total(rows, lambda x, good: (x - centre).T @ (x - centre)) / documents
    scale = np.sqrt(np.diag(products)) + 1e-3
    products = products / np.outer(scale, scale)

    def on_steps(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Clipped measures, the step below each worth, and how far on to the next one it is."""
        x = np.clip((x - centre) / scale, -8, 8)
        at = (np.clip(x @ weights / reach, -1, 1) + 1) / 2 * (STEPS - 1)
        step = np.minimum(at.astype(int), STEPS - 2)
        return x, step, at - step

    for _ in range(25):  # Newton's method on the logistic loss of the differences
        reach = 8 * np.sqrt(max(weights @ products @ weights, 1e-9))
        worth = np.linspace(-reach, reach, STEPS)

        def sums(x: np.ndarray, good: np.ndarray, weights=weights) -> np.ndarray:
            x, step, on = on_steps(x, weights)
            out, rows = np.zeros((2, STEPS, WIDTH + 1)), np.column_stack((np.ones(len(x)), x))
            np.add.at(out, (good, step), rows * (1 - on)[:, None])
            np.add.at(out, (good, step + 1), rows * on[:, None])
            return out

        (n_bad, x_bad), (n_good, x_good) = ((side[:, 0], side[:, 1:]) for side in _total(rows, sums))
        chance = 1 / (1 + np.exp(-np.clip(worth[:, None] - worth, -30, 30)))  # of the good one (rows)
        doubt, pairs = chance * (1 - chance), n_good.sum() * n_bad.sum()
        slope = (((1 - chance) @ n_bad) @ x_good - (n_good @ (1 - chance)) @ x_bad) / pairs - RIDGE * weights
        weight = np.stack((n_good @ doubt, doubt @ n_bad))

        def spread(x: np.ndarray, good: np.ndarray, weights=weights, weight=weight) -> np.ndarray:
            x, step, on = on_steps(x, weights)
            return (x * (weight[good, step] * (1 - on) + weight[good, step + 1] * on)[:, None]).T @ x

        across = x_good.T @ doubt @ x_bad
        bend = (_total(rows, spread) - across - across.T) / pairs
        change = np.linalg.solve(bend + RIDGE * np.eye(WIDTH), slope)
        weights = weights + change
        if np.abs(change).max() < 5e-3 * max(np.abs(weights).max(), 0.1):
            break

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.clip((x - centre) / scale, -8, 8) @ weights)], ["worth"])

    # halfway between the best document below the quantile and the next one
    at = [float(share_bad), float(min(share_bad + 1 / documents, 1))]
    ends = rows.mapInArrow(valued, "worth double").agg(F.percentile_approx("worth", at, 1_000_000)).first()[0]
    return QualityModel(centre, scale, weights, float(np.mean(ends)))


def held_out(doc_id: str = "doc_id"):
    """True for the third of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1), leaving
    out held-out documents and rows without an id or label."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out())
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").distinct()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values = pa.array(list(measures(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", "x"])

    # measures are much shorter than texts, so only they are joined
    rows = docs.mapInArrow(measured, "doc_id long, x array<double>").join(known, "doc_id")
    return fit_preferences(staged(rows.select("x", F.col("quality").cast("int").alias("good")), "quality_measures"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for each row of ``docs`` (doc_id, text): 0 to 1, higher is
    better. NULL texts are scored as empty ones. Other columns are ignored."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(batch.column("text")))], ["doc_id", "score"]
            )

    return docs.mapInArrow(scored, docs.select("doc_id", F.lit(0.0).alias("score")).schema)


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all columns."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.filter(pa.array(model.scores(batch.column("text")) >= least))

    return docs.mapInArrow(good, docs.schema)
