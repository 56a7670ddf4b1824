"""Texts as runs of repeated units that tokenisers of the byte-level BPE family treat
independently: a unit is white space followed by other characters. No match of the
split pattern crosses from other characters to white space, so the tokens of a text
are those of its units in a row, and each distinct unit is encoded once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cartlens.llm.text import flat_bytes, offsets

SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\v\f\r")] = True
# First bytes of the three-byte characters among which other white space is found.
WIDE = np.zeros(256, bool)
WIDE[[0xE1, 0xE2, 0xE3]] = True
# ASCII letters and ASCII marks; the apostrophe is neither, as it begins contractions.
LETTER, MARK = np.zeros(256, bool), np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True
MARK[33:127] = True
MARK[[39, *range(48, 58)]] = False
MARK &= ~LETTER


def text_units(texts: pa.Array, marks: bool = False) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct units, the number of each unit of all texts in a row, and the number of
    units of each text. With ``marks``, units are also cut between letters and marks,
    for tokenisers that never join the two."""
    data, starts = flat_bytes(texts)
    if not len(data):
        return [], np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    space = SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[1:-1] = space[1:] & ~space[:-1]
    # after a character that may be white space of another kind, the unit goes on
    wide, narrow = WIDE[data], data == 0xC2
    first[3:-1] &= ~wide[:-3]
    first[2:-1] &= ~narrow[:-2]
    if marks:
        letter, mark = LETTER[data], MARK[data]
        first[1:-1] |= (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
    first[starts] = True
    cuts = np.flatnonzero(first)
    units = pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(cuts, starts))
    return units.dictionary.to_pylist(), units.indices.to_numpy().astype(np.int64), counts


def gather(flat: np.ndarray, bounds: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``flat`` between ``bounds`` that ``order`` names, in that order, and
    where each begins, with the total at the end."""
    lengths = np.diff(bounds)[order]
    ends = offsets(lengths)
    if not ends[-1]:
        return flat[:0], ends
    return flat[np.repeat(bounds[:-1][order] - ends[:-1], lengths) + np.arange(ends[-1])], ends
