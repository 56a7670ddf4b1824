"""Words of whole texts, for functions that run over Arrow batches.

A word is a run of characters other than the ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text, so that a task's
    memory doesn't depend on Spark's batch size; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and the number of words of each text.
    ``lower`` turns A-Z to a-z and leaves other letters alone."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    # white space at either end of a text leaves an empty string there
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    seen = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)))
    return words.filter(real), np.diff(seen[lists.offsets.to_numpy()])


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; every distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[coded.indices.to_numpy()]


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where each run of ``counts`` begins, with the total at the end."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` items from each position on (the last ``size - 1``
    positions have none), by doubling: a window is two windows of half its size."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    whole, done, part, width = None, 0, hashes, 1
    while True:
        if size & width:
            piece = part[done:]
            whole = piece if whole is None else mixed(whole[: len(piece)] * MIX + piece)
            done += width
        if done == size:
            return mixed(whole)
        part = mixed(part[:-width] * MIX + part[width:])
        width *= 2


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins, with the
    total at the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]
