"""Benchmark items inside documents, allowing for small edits.

Texts are compared without case, ASCII punctuation and white space. An item that may
differ by k edits is cut into k + 1 pieces: whatever the edits, one piece is unharmed.
An Aho-Corasick automaton finds all pieces in one pass over a text, and the edit
distance of the item to the text around each hit decides. Short items must stand in the
text word for word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import text_slices

EDIT_RATE = 0.05
# Items shorter than this (as compared) are too short for edits: their words must be there
# unchanged. A single word is no item.
MIN_LENGTH = 20
# Items go to the tasks in blocks of about this many bytes.
BLOCK_BYTES = 8 << 20

IGNORED = bytes(c for c in range(128) if not chr(c).isalnum())
SPACED = bytes.maketrans(IGNORED, b" " * len(IGNORED))


def comparable(text: str | None) -> str:
    """Lower-cased text without ASCII punctuation and white space, one character per
    UTF-8 byte."""
    return (text or "").lower().encode("utf-8", "replace").translate(None, IGNORED).decode("latin-1")


def spaced(text: str | None) -> str:
    """The words that comparable() joins, with a space around each."""
    words = (text or "").lower().encode("utf-8", "replace").translate(SPACED).split()
    return b" ".join([b"", *words, b""]).decode("latin-1")


def fewest_edits(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``text``.

    Myers' bit-parallel column: bit i of ``up`` (``down``) says that row i + 1 of the
    distance table is one more (less) than row i.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = edits
    for c in text:
        equal = masks.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = (down | ~(diagonal | up)) & full
        right_down = up & diagonal
        edits += bool(right_up & last) - bool(right_down & last)
        best = min(best, edits)
        right_up, right_down = (right_up << 1) & full, (right_down << 1) & full
        vertical = equal | down
        up = (right_down | ~(vertical | right_up)) & full
        down = right_up & vertical
    return best


def _automaton(words: dict[str, list]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, value in words.items():
        automaton.add_word(word, value)
    if words:
        automaton.make_automaton()
    return automaton


def item_finder(items: list[tuple[int, str | None]], edit_rate: float) -> Callable[[str | None], dict[int, int]]:
    """A function from a text to the items in it, each with its number of edits."""
    texts, pieces, short = {}, defaultdict(list), defaultdict(list)
    for number, (_, text) in enumerate(items):
        item = comparable(text)
        if len(item) < MIN_LENGTH:
            if len(words := spaced(text)) > 2 and " " in words[1:-1]:
                short[words].append(number)
            continue
        texts[number] = item
        cuts = np.linspace(0, len(item), int(len(item) * edit_rate) + 2).astype(int)
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            pieces[item[start:end]].append((number, int(end)))
    automaton, whole = _automaton(pieces), _automaton(short)

    def find(text: str | None) -> dict[int, int]:
        found = {items[k][0]: 0 for _, numbers in (whole.iter(spaced(text)) if short else ()) for k in numbers}
        text, starts = comparable(text), defaultdict(set)
        for end, places in automaton.iter(text) if pieces else ():
            for number, offset in places:
                starts[number].add(end + 1 - offset)
        for number, at in starts.items():
            item, edits = texts[number], int(len(texts[number]) * edit_rate)
            best, done = edits + 1, 0
            for start in sorted(at):  # places that overlap are searched together
                if start < done:
                    continue
                end = start + len(item) + edits
                for other in sorted(x for x in at if x > start):
                    if other - edits > end:
                        break
                    end = other + len(item) + edits
                best, done = min(best, fewest_edits(item, text[max(0, start - edits) : end])), end
            if best <= edits:
                found[items[number][0]] = best
        return found

    return find


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    """The items in blocks of bounded size, however many there are."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        yield [tuple(row) for row in block.distinct().collect()]


def find_leaks(docs: DataFrame, items: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """``(doc_id, item_id, edits)`` for each row of ``docs`` (doc_id, text) and each of
    ``items`` (item_id, text) that the text holds with at most ``edit_rate`` edits per
    character. NULL and empty texts hold nothing, and items of less than two words are in none.
    Rows that repeat are judged each. Other columns are ignored."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in _blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            find = item_finder(shared.value, edit_rate)
            for batch in text_slices(batches):
                ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
                rows = [(i, *hit) for i, text in zip(ids, texts, strict=True) for hit in find(text).items()]
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits"]
                )

        part = docs.mapInArrow(scan, "doc_id long, item_id long, edits long")
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The rows of ``docs`` whose text holds none of ``items``, with all columns."""
    for block in _blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            find = item_finder(shared.value, edit_rate)
            for batch in text_slices(batches):
                yield batch.filter(pa.array([not find(t) for t in batch.column("text").to_pylist()], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
