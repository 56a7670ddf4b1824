"""Stretches of a text that say the same few words over and over.

A run has a period: words that far apart are equal. Texts are first compressed as
Re-Pair does, by giving pairs of neighbouring symbols that repeat a symbol of their own.
Whatever a symbol stands for is then searched once: the runs that cross the joint of its
two halves hold wherever the symbol was put. What compression leaves of a text is searched
at the joints between its symbols. Pieces of a longer run are merged into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import MIX, hash_words, mixed, offsets, split_words, text_slices

# A run says its period so often at least, and has so many words.
REPEATS, LEAST_WORDS = 4, 6
# Periods tried at once, over all joints.
CHUNK = 1 << 20
# Two prime moduli and bases for the sums that tell whether two stretches are equal.
FIELDS = [(np.uint64(2147483647), 1000003), (np.uint64(2147483629), 998244353)]

SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of runs with ``counts`` items: its run, and its place there."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(offsets(counts)[:-1], counts)


class Stretches:
    """Tells whether stretches of a row of words are equal, without reading them."""

    def __init__(self, words: np.ndarray):
        self.tables = []
        for prime, base in FIELDS:
            power = np.ones(len(words) + 1, np.uint64)
            done = 1
            while done < len(power):
                step = min(done, len(power) - done)
                power[done : done + step] = power[:step] * np.uint64(pow(base, done, int(prime))) % prime
                done += step
            sums = offsets(mixed(words ^ prime) % prime * power[:-1] % prime).astype(np.uint64) % prime
            self.tables.append((prime, power, sums))

    def equal(self, i: np.ndarray, j: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether ``length`` words from i and from j on are equal, where i <= j."""
        same = np.ones(len(i), bool)
        for prime, power, sums in self.tables:
            a = (sums[i + length] + prime - sums[i]) % prime * power[j - i] % prime
            same &= a == (sums[j + length] + prime - sums[j]) % prime
        return same

    def reach(self, i: np.ndarray, j: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """For how many words, up to ``most``, the stretches from i and j on (or, with
        ``back``, before them) are equal."""
        done = np.zeros(len(i), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            step = 1 << bit
            k = np.flatnonzero(done + step <= most)
            shift = -done[k] - step if back else done[k]
            done[k[self.equal(i[k] + shift, j[k] + shift, step)]] += step
        return done


def re_pair(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compress a row of words (64-bit names). Returns a row (name, start, joint, end) for
    each time that a symbol took the place of a pair, and where the symbols that are left
    begin, with the total at the end.

    A round replaces, wherever they stand, pairs that repeat and that no overlapping pair
    outranks: more frequent ones go first. A symbol's name is made from its two parts.
    """
    names, at = words.copy(), np.arange(len(words) + 1)
    alone = np.zeros(len(words), bool)  # the pair that begins here is the only one of its kind
    alone[-1:] = True
    log = [np.zeros((4, 0), np.uint64)]
    while True:
        i = np.flatnonzero(~alone)
        pair = mixed(mixed(names[i]) * MIX + names[i + 1])
        codes = pd.factorize(pair)[0]
        count = np.bincount(codes)[codes] if len(codes) else codes
        alone[i[count == 1]] = True
        i, pair, count = i[count > 1], pair[count > 1], count[count > 1]
        if not len(i):
            return np.concatenate(log, axis=1), at
        ranks = np.zeros(len(names) + 2, np.uint64)
        ranks[i + 1] = (np.frexp(count)[1].astype(np.uint64) << np.uint64(58)) | (pair >> np.uint64(6))
        left, own, right = ranks[i], ranks[i + 1], ranks[i + 2]
        # a pair of equal symbols overlaps itself: every second one is taken
        first = np.maximum.accumulate(np.where(own != left, i, 0))
        taken = (own >= left) & (own >= right) & ((i - first) % 2 == 0)
        i, pair = i[taken], pair[taken]
        log.append(np.stack([pair, at[i].astype(np.uint64), at[i + 1].astype(np.uint64), at[i + 2].astype(np.uint64)]))
        names[i] = pair
        alone[i] = False
        alone[i[i > 0] - 1] = False
        kept = np.ones(len(names), bool)
        kept[i + 1] = False
        names, at, alone = names[kept], at[np.append(kept, True)], alone[kept]
        alone[-1] = True


def crossing_runs(words: np.ndarray, same: Stretches, low: np.ndarray, joint: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Rows (joint's number, start, end, period) of the runs around each joint, cut to the
    words from low to high. One side of the joint holds two periods at least."""
    found = [np.zeros((4, 0), np.int64)]
    for right in (True, False):
        side = (high - joint if right else joint - low) // 2
        ends = offsets(np.minimum(side, (high - low) // REPEATS))
        begin = 0
        while begin < len(joint):
            stop = max(begin + 1, int(np.searchsorted(ends, ends[begin] + CHUNK, side="right")) - 1)
            k, q = ragged(np.diff(ends[begin : stop + 1]))
            k, q, begin = k + begin, q + 1, stop
            edge = joint[k] - (0 if right else 1)
            alike = words[edge] == words[edge + (q if right else -q)]
            k, q = k[alike], q[alike]
            start = joint[k] if right else joint[k] - 2 * q
            square = same.equal(start, start + q, q)
            k, q, start = k[square], q[square], start[square]
            end = start + q + same.reach(start, start + q, high[k] - q - start)
            start = start - same.reach(start, start + q, start - low[k], back=True)
            long = end - start >= REPEATS * q
            found.append(np.stack([k, start, end, q])[:, long])
    return _shortest_periods(np.concatenate(found, axis=1))


def _shortest_periods(runs: np.ndarray) -> np.ndarray:
    """Of runs (group, start, end, period) over the same words, the one with the shortest
    period: the others are multiples of it."""
    runs = runs[:, np.lexsort(runs[::-1])]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:3, 1:] != runs[:3, :-1]).any(0)
    return runs[:, new]


def _merged(runs: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) that are no piece of another one with their period."""
    runs = runs[:, np.lexsort((-runs[1], runs[0], runs[2]))]
    if not runs.shape[1]:
        return runs
    ends = runs[1] + runs[2] * (runs[1].max() + 1)  # the periods ascend, so earlier ones stay below
    new = np.ones(len(ends), bool)
    new[1:] = ends[1:] > np.maximum.accumulate(ends)[:-1]
    runs = runs[:, new]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def word_runs(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in texts with ``counts`` words, whose word
    hashes stand in a row; by start, then period."""
    # no word of one text equals one of another, so no pair across texts repeats
    words = mixed(hashes + np.repeat(np.arange(len(counts), dtype=np.uint64), counts) * MIX)
    same = Stretches(words)
    log, at = re_pair(words)
    codes = pd.factorize(log[0])[0]
    places = log[1:].astype(np.int64)

    order = np.argsort(codes, kind="stable")
    uses = offsets(np.bincount(codes)) if len(codes) else np.zeros(1, np.int64)
    low, joint, high = places[:, order[uses[:-1]]]
    inner = crossing_runs(words, same, low, joint, high)
    k, use = ragged(np.diff(uses)[inner[0]])
    symbol = inner[0][k]
    moved = places[0][order[uses[symbol] + use]] - low[symbol]

    # Joint number n of a text lies between as many symbols on both sides as the largest
    # power of two that divides n: every run is whole around one of the joints it crosses.
    text_starts = np.searchsorted(at, offsets(counts))
    text, n = ragged(np.diff(text_starts))
    text, n = text[n > 0], n[n > 0]
    wide, first = n & -n, text_starts[text]
    outer = crossing_runs(words, same, at[first + n - wide], at[first + n], at[np.minimum(first + n + wide, text_starts[text + 1])])

    runs = np.concatenate([outer[1:], np.stack([inner[1][k] + moved, inner[2][k] + moved, inner[3][k]])], axis=1)
    return _merged(runs[:, runs[1] - runs[0] >= LEAST_WORDS])


def find_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` for each row of ``docs`` (doc_id, text; other
    columns are ignored). ``runs`` lists start (word number from 0), length and period, by
    start and then period: stretches of LEAST_WORDS words or more in which words a period
    apart are equal, REPEATS periods or more, and that no neighbouring word continues.
    ``collapsed`` is the text with each run cut to its first period, words joined by one
    space. NULL, empty and blank texts have no words and no runs; repeated rows and rows
    without a doc_id are treated like any other."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, counts = split_words(batch.column("text"))
            starts = offsets(counts)
            begin, end, period = word_runs(hash_words(words), counts)
            text = np.searchsorted(starts, begin, side="right") - 1
            change = np.bincount(begin + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
            kept = np.cumsum(change)[:-1] == 0
            ends = pa.array(offsets(kept)[starts].astype(np.int32))
            runs = pa.StructArray.from_arrays(
                [pa.array(c, pa.int64()) for c in (begin - starts[text], end - begin, period)], ["start", "length", "period"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)), runs),
                    pc.binary_join(pa.ListArray.from_arrays(ends, words.filter(pa.array(kept))), " "),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(rows, SCHEMA)
