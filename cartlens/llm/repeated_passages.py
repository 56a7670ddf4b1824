"""Removal of word passages that an earlier document already holds.

Words are taken as they stand. A passage of ``WINDOW`` words is repeated when the
same words start somewhere in a document with a smaller doc_id. Only the windows at
positions of a difference cover are hashed first: whatever the offset between two
documents, some position of any ``PERIOD`` in a row is in the cover on both sides, so
two equal passages always share an anchor of ``ANCHOR`` words. Anchors that occur in
one document only are out; windows around the others are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.staging import staged
from cartlens.llm.text import MIX, hash_words, mixed, offsets, split_words, text_slices, window_hashes

WINDOW = 50
# Every difference modulo 31 is a difference of two of these residues.
COVER, PERIOD = (1, 5, 11, 24, 25, 27), 31
ANCHOR = WINDOW - PERIOD + 1

HASHES = "doc_id long, hashes array<long>"
PARTS = "doc_id long, n_words long, n_removed long, kept string, text string, hashes array<long>"


def _windows(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions from which ``size`` words of one text follow, among the words of several
    texts in a row, and the hashes of these words."""
    windows = window_hashes(hashes, size)
    left = np.repeat(offsets(counts)[1:], counts) - np.arange(len(hashes))
    at = np.flatnonzero(left[: len(windows)] >= size)
    return at, windows[at]


def _anchors(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of texts that are long enough for a passage."""
    at, anchors = _windows(hashes, counts, ANCHOR)
    place = (np.arange(len(hashes)) - np.repeat(offsets(counts)[:-1], counts))[at]
    taken = np.isin(place % PERIOD, COVER) & (np.repeat(counts, counts)[at] >= WINDOW)
    return at[taken], anchors[taken]


def _lists(at: np.ndarray, values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The distinct ``values`` at ascending positions ``at`` as one list for each text."""
    text = np.searchsorted(offsets(counts), at, side="right").astype(np.uint64)
    first = np.sort(np.unique(values ^ mixed(text * MIX), return_index=True)[1])
    at, values = at[first], values[first]
    bounds = np.searchsorted(at, offsets(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))


def _joined(words: pa.Array, counts: np.ndarray) -> pa.Array:
    """Each text's words with one space between them."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets(counts).astype(np.int32)), words), " ")


def _wanted(batch: pa.RecordBatch) -> np.ndarray:
    lists = batch.column("hashes")
    return np.unique(pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64)).view(np.uint64)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, counts = split_words(batch.column("text"))
        found = _lists(*_anchors(hash_words(words), counts), counts)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "hashes"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without shared anchors are done; others go on as they are, with the
    hashes of the windows that hold a shared anchor (given in ``hashes``)."""
    for batch in text_slices(batches):
        words, counts = split_words(batch.column("text"))
        hashes = hash_words(words)
        at, anchors = _anchors(hashes, counts)
        hits = np.zeros(len(hashes) + PERIOD + 1, np.int64)
        # an anchor that is shared is so in every document that has it
        hits[at[np.isin(anchors, _wanted(batch))] + 1] = 1
        hits = np.cumsum(hits)
        at, windows = _windows(hashes, counts, WINDOW)
        held = hits[at + PERIOD] > hits[at]
        found = _lists(at[held], windows[held], counts)
        going_on = pc.list_value_length(found).to_numpy() > 0
        kept, texts = _joined(words, counts), batch.column("text")
        columns = [
            pa.array(counts, pa.int64()),
            pa.array(np.zeros(len(counts), np.int64), mask=going_on),
            pa.array([None if on else kept[k].as_py() for k, on in enumerate(going_on)], pa.string()),
            pa.array([texts[k].as_py() if on else None for k, on in enumerate(going_on)], pa.string()),
            found,
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept", "text", "hashes"]
        )


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their repeated windows, given in ``hashes``."""
    for batch in text_slices(batches):
        words, counts = split_words(batch.column("text"))
        hashes = hash_words(words)
        at, windows = _windows(hashes, counts, WINDOW)
        # a window may be repeated in one document and the first of its kind in another
        bounds, edges = np.searchsorted(at, offsets(counts)), np.zeros(len(hashes) + 1, np.int64)
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            wanted = _wanted(batch.slice(k, 1))
            if len(wanted):
                starts = at[a:b][np.isin(windows[a:b], wanted)]
                edges[starts] += 1
                edges[starts + WINDOW] -= 1
        keep = np.cumsum(edges)[:-1] == 0
        left = np.diff(offsets(keep)[offsets(counts)])
        columns = [pa.array(counts, pa.int64()), pa.array(counts - left), _joined(words.filter(pa.array(keep)), left)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept"])


def _first_documents(hashes: DataFrame) -> DataFrame:
    """Hashes that occur under several doc_ids, with the smallest of these."""
    return (
        hashes.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for each row of ``docs`` (doc_id, text;
    other columns are ignored). ``kept`` holds the words that stay, joined by one space.

    Every word covered by a repeated window goes; windows are judged on the input, so
    the order of documents in it doesn't matter. NULL and empty texts have no words.
    Rows that repeat a doc_id don't count as earlier than each other; rows without a
    doc_id keep all words and take none from others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    anchors = docs.where("doc_id IS NOT NULL").mapInArrow(_anchor_rows, HASHES)
    anchors = anchors.select("doc_id", F.explode("hashes").alias("hash"))
    shared = anchors.join(_first_documents(anchors).select("hash"), "hash", "left_semi")
    shared = shared.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))
    parts = staged(docs.join(shared, "doc_id", "left").mapInArrow(_window_rows, PARTS), "passages")

    windows = parts.where("n_removed IS NULL").select("doc_id", F.explode("hashes").alias("hash"))
    repeated = windows.join(_first_documents(windows), "hash").where("doc_id > low")
    repeated = repeated.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))
    open_texts = parts.where("n_removed IS NULL").select("doc_id", "text")
    cut = open_texts.join(repeated, "doc_id", "left")
    done = parts.where("n_removed IS NOT NULL").select("doc_id", "n_words", "n_removed", "kept")
    return done.union(cut.mapInArrow(_cut_rows, "doc_id long, n_words long, n_removed long, kept string"))
