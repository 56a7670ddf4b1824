"""Fingerprints of texts by content-defined chunks.

A gear hash rolls over the bytes, and a chunk ends where its top bits are zero, so cuts
depend on the text around them only and survive what is inserted or removed elsewhere.
Chunks are normalised: a cut before the usual length needs more zero bits than one
after it. A fingerprint is the set of the chunks' digests and lengths.
"""

from __future__ import annotations

from base64 import b64decode, b64encode

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from cartlens.llm.text import flat_bytes, offsets

# Chunk lengths in bytes. The hash covers the last 16 bytes, so with LEAST at 16 no cut
# depends on anything before its chunk.
LEAST, USUAL, MOST = 16, 48, 256
STRICT, LOOSE = 1 << 9, 1 << 12  # a 16-bit hash below these ends a chunk: 1 in 128, 1 in 16
SLICE_BYTES = 2 << 20

_rng = np.random.default_rng(7)
GEAR = _rng.integers(0, 2**16, 256, dtype=np.uint16)
BYTE_CODES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
PLACE_CODES = _rng.integers(0, 2**63, MOST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def chunk_ends(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where chunks end in the bytes of several texts (``starts`` has the total at the
    end). All texts advance by one chunk at a time together."""
    gear = GEAR[data]
    for width in (1, 2, 4, 8):
        older = gear[:-width] << np.uint16(width)
        gear = np.concatenate((gear[:width], gear[width:] + older))
    far = np.array([len(data) + MOST])
    strict = np.concatenate((np.flatnonzero(gear < STRICT), far))
    loose = np.concatenate((np.flatnonzero(gear < LOOSE), far))
    at, end, found = starts[:-1], starts[1:], []
    while True:
        at, end = at[at < end], end[at < end]
        if not len(at):
            return np.sort(np.concatenate([*found, np.zeros(0, np.int64)]))
        cut = strict[np.searchsorted(strict, at + LEAST - 1)]
        late = loose[np.searchsorted(loose, at + USUAL - 1)]
        cut = np.where(cut < at + USUAL - 1, cut, late)
        at = np.minimum(np.minimum(cut + 1, at + MOST), end)
        found.append(at)


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text: eight characters for every distinct chunk, in
    order, of which 40 bits are its digest and 8 its length less one."""
    out = []
    begin, sizes = 0, np.diff(flat_bytes(texts)[1])
    while begin < len(texts):
        stop = begin + max(1, int(np.searchsorted(np.cumsum(sizes[begin:]), SLICE_BYTES, side="right")))
        data, starts = flat_bytes(texts.slice(begin, stop - begin))
        ends = chunk_ends(data, starts)
        firsts = np.concatenate(([0], ends))[:-1].astype(np.int64)
        lengths = ends - firsts
        records = np.zeros(0, np.uint64)
        if len(ends):
            place = np.arange(len(data)) - np.repeat(firsts, lengths)
            digests = np.add.reduceat(BYTE_CODES[data] * PLACE_CODES[place], firsts) >> np.uint64(24)
            records = (digests << np.uint64(8)) | (lengths - 1).astype(np.uint64)
        cuts = np.searchsorted(ends, starts, side="right")
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            rows = np.unique(records[a:b]).astype(">u8").view(np.uint8).reshape(-1, 8)
            out.append(b64encode(rows[:, 2:].tobytes()).decode())
        begin = stop
    return out


def share_contained(part: str, whole: str) -> float:
    """The share of ``part``'s text, by length, whose chunks are in ``whole`` too: 0 to
    1. An empty text is contained in an empty text only."""
    if part == whole:
        return 1.0
    a, b = ({x[i : i + 8] for i in range(0, len(x), 8)} for x in (part, whole))
    length = lambda chunks: sum(b64decode(c)[-1] + 1 for c in chunks)
    common = length(a & b)
    return common / (common + length(a - b)) if common else 0.0


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text column; NULL counts as empty, whose fingerprint is empty."""
    return pa.array(fingerprints(texts), pa.string())


@F.arrow_udf(DoubleType())
def containment(part: pa.Array, whole: pa.Array) -> pa.Array:
    """How much of the first fingerprint's text the second one's holds, 0 to 1."""
    pairs = zip(part.to_pylist(), whole.to_pylist(), strict=True)
    return pa.array([share_contained(a or "", b or "") for a, b in pairs], pa.float64())
