"""Which documents to keep, by fixed rules and by boosted trees over their statistics.

Very short texts and texts that mostly repeat themselves go first. The others are judged
by gradient-boosted trees learnt from labelled documents. More symbols, repeated lines or
repeated words can only lower a document's score, whatever the labels suggest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.quality import measures
from cartlens.llm.text import MIX, flat_bytes, hash_words, offsets, split_words, text_slices, window_hashes

FEWEST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

# The trees are fitted on at most so many labelled documents.
SAMPLE_DOCUMENTS = 20_000
TREES, DEPTH, BINS = 80, 4, 64
RATE, RIDGE, LEAST_WEIGHT = 0.15, 1.0, 2.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def count_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """COUNTS of each text: words, characters in them, symbols, lines with a word that
    repeat an earlier line, and words in windows of three that occur twice or more."""
    data, starts = flat_bytes(texts)
    per_text = lambda flags: np.diff(offsets(flags)[starts])
    in_word, symbol = np.zeros(256, bool), np.zeros(256, bool)
    in_word[[c for c in range(256) if c != 32 and not 9 <= c <= 13 and c & 0xC0 != 0x80]] = True
    symbol[list(SYMBOLS)] = True

    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    flat = lines.flatten()
    text = np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy()))
    worded = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0).to_numpy(zero_copy_only=False)
    codes = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    again = pd.Series(codes * len(texts) + text).duplicated().to_numpy() & worded

    words, counts = split_words(texts)
    text_of_word = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    # words carry their text's number, so that windows of different texts differ
    windows = window_hashes(hash_words(words) + text_of_word * MIX, REPEAT_WINDOW)
    found = np.flatnonzero(pd.Series(windows).duplicated(keep=False).to_numpy())
    repeated = np.zeros(len(words), bool)
    for step in range(REPEAT_WINDOW):
        repeated[found + step] = True
    return {
        "n_words": counts.astype(np.int64),
        "word_chars": per_text(in_word[data]),
        "n_symbols": per_text(symbol[data]),
        "n_dup_lines": np.bincount(text[again], minlength=len(texts)),
        "n_repeat_words": np.diff(offsets(repeated)[offsets(counts)]),
    }


def features(texts: pa.Array, counts: dict[str, np.ndarray]) -> np.ndarray:
    """A row for each text: the three shares that may only lower a score, then others."""
    words = np.maximum(counts["n_words"], 1)
    lines = np.maximum(pc.count_substring(pc.fill_null(texts, ""), "\n").to_numpy(zero_copy_only=False), 0) + 1
    falling = [
        counts["n_symbols"] / np.maximum(counts["word_chars"], 1),
        counts["n_dup_lines"] / lines,
        counts["n_repeat_words"] / words,
    ]
    return np.column_stack([*falling, counts["word_chars"] / words, measures(texts)])


FALLING = 3  # so many columns of features() come first that may only lower a score


@dataclass(frozen=True)
class Trees:
    """Full binary trees as arrays with a row for each tree. Node k of ``feature`` and
    ``limit`` leads to 2k + 1, or to 2k + 2 above the limit; ``value`` has the leaves."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """0 to 1 for each row of features."""
        node, row = np.zeros((len(self.feature), len(x)), np.int64), np.arange(len(x))
        for _ in range(DEPTH):
            above = x[row, np.take_along_axis(self.feature, node, 1)] > np.take_along_axis(self.limit, node, 1)
            node = 2 * node + 1 + above
        total = self.start + np.take_along_axis(self.value, node - self.feature.shape[1], 1).sum(0)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, good: np.ndarray, falling: int = FALLING) -> Trees:
    """Trees for rows of features and whether each is good. The score never rises with any
    of the first ``falling`` columns. With labels of one kind only, all score the same."""
    inner, leaves, width = 2**DEPTH - 1, 2**DEPTH, x.shape[1]
    feature, limit = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf)
    value = np.zeros((TREES, leaves))
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3) if len(good) else 0.5
    start = float(np.log(share / (1 - share)))
    if len(good) == 0 or good.all() or not good.any():
        return Trees(feature, limit, value, start)

    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    bins = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)])
    last = np.array([len(c) for c in cuts])  # rows in the last bin are above every cut
    cells, score = bins + np.arange(width) * BINS, np.full(len(x), start)
    one_way = np.arange(width)[:, None] < falling
    best_value = lambda g, h, low, high: np.clip(g / (h + RIDGE), low, high)
    gain = lambda g, h, v: 2 * g * v - (h + RIDGE) * v * v
    for tree in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        pull, weight = good - chance, chance * (1 - chance)
        node, low, high = np.zeros(len(x), np.int64), np.full(1, -np.inf), np.full(1, np.inf)
        for level in range(DEPTH):
            count, first = 2**level, 2**level - 1
            at = (node[:, None] * width * BINS + cells).ravel()
            sums = [
                np.bincount(at, np.repeat(w, width), count * width * BINS).reshape(count, width, BINS).cumsum(2)
                for w in (pull, weight)
            ]
            (g, h), (g_all, h_all) = sums, (s[:, :, -1:] for s in sums)
            bounds = low[:, None, None], high[:, None, None]
            left, right = best_value(g, h, *bounds), best_value(g_all - g, h_all - h, *bounds)
            gains = gain(g, h, left) + gain(g_all - g, h_all - h, right) - gain(g_all, h_all, best_value(g_all, h_all, *bounds))
            useless = (h < LEAST_WEIGHT) | (h_all - h < LEAST_WEIGHT) | (np.arange(BINS) >= last[:, None]) | (one_way & (right > left))
            gains = np.where(useless, 0, gains).reshape(count, -1)
            chosen, nodes = gains.argmax(1), np.arange(count)
            split = gains[nodes, chosen] > 1e-6
            f, b = np.divmod(chosen, BINS)
            feature[tree, first + nodes] = f
            limit[tree, first + nodes[split]] = [cuts[i][j] for i, j in zip(f[split], b[split], strict=True)]
            # what follows on either side of a one-way split stays on its side of the middle
            middle = (left[nodes, f, b] + right[nodes, f, b]) / 2
            bound = split & (f < falling)
            low, high = (
                np.column_stack([np.where(bound, middle, low), low]).ravel(),
                np.column_stack([high, np.where(bound, middle, high)]).ravel(),
            )
            node = 2 * node + (split[node] & (bins[np.arange(len(x)), f[node]] > b[node]))
        g, h = (np.bincount(node, w, leaves) for w in (pull, weight))
        value[tree] = RATE * best_value(g, h, low, high)
        score += value[tree, node]
    return Trees(feature, limit, value, start)


def train_rules(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> Trees:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1; others are left
    out). Of more than ``most`` labels, those with the smallest hashed ids are taken."""
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("good"))
    known = known.where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(most)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            x = features(batch.column("text"), count_statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("good"), pa.array(list(x), pa.list_(pa.float64()))], ["doc_id", "good", "x"]
            )

    found = rows.mapInArrow(measured, "doc_id long, good int, x array<double>").toPandas().sort_values(["doc_id", "good"])
    none = pa.array([""])
    width = features(none, count_statistics(none)).shape[1]
    return fit_trees(np.array(found["x"].tolist(), float).reshape(-1, width), found["good"].to_numpy() == 1)


def judge(docs: DataFrame, trees: Trees, least: float = 0.5) -> DataFrame:
    """``(doc_id, COUNTS, base_failed, score, kept)`` for each row of ``docs`` (doc_id, text;
    other columns are ignored). ``base_failed``: under FEWEST_WORDS words, or over
    MOST_REPEATED per cent of them repeated. The rest are kept from a score of ``least`` on.
    NULL and empty texts have no words and fail; repeated rows are judged each."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text")
            counts = count_statistics(texts)
            failed = (counts["n_words"] < FEWEST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
            scores = trees.scores(features(texts, counts))
            columns = [*(counts[c] for c in COUNTS), failed, scores, ~failed & (scores >= least)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *COUNTS, "base_failed", "score", "kept"]
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, score double, kept boolean"
    return docs.mapInArrow(judged, schema)
