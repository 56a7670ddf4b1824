"""Closeness of documents to a target domain by cross-entropy difference.

Two bigram models, one of the target documents and one of all documents, share one
vocabulary and one way of smoothing, and the counts of the larger one are scaled to the
size of the other. A document's score is how many nats per word the target model saves
against the background model. Its own words are taken out of both before, so it gains
nothing from being in the target itself.

Documents are dealt into slices of a few megabytes. A slice asks for the counts of its
distinct words and word pairs; these requests are dealt by key, summed over all slices,
and answered in the order in which they were asked. Every word and pair counts, however
rare, and travels once for each slice and not for each time it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import MIX, hash_words, mixed, offsets, split_words

SLICE_BYTES = 12 << 20
# Each part of the keys has those of about so many bytes of text.
PART_BYTES = 4 << 20
# Words whose losses are worked out at once.
BLOCK_WORDS = 1 << 17

# Marks before and after each text, and the key under which all words are counted.
START, END, ALL = (np.uint64(k) for k in (1, 2, 3))
# How much the shared vocabulary counts against a model's own words, and how many words'
# worth a word's own frequency has against its frequency after the word before it.
VOCABULARY_WEIGHT, WORD_WEIGHT = 0.2, 50.0

ASKED = "part int, slice long, keys array<long>, target array<long>, every array<long>"
ANSWERS = "part int, slice long, target array<long>, every array<long>"
SCORES = "doc_id long, n_words long, target_loss double, background_loss double, score double"


def _read(rows: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Ids and texts of the documents among ``rows``, and which are in the target: a row
    that only names a document says so."""
    marks = rows.column("mark").to_numpy()
    ids = rows.column("doc_id").to_pandas()
    docs = rows.filter(pa.array(~marks))
    wanted = ids[~marks].isin(set(ids[marks].dropna())).to_numpy(bool)
    return docs.column("doc_id"), docs.column("text").combine_chunks(), wanted


def _sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """START, the words and END of each text with words, in a row; the text of each; and the
    number of words of every text."""
    words, counts = split_words(texts, lower=True)
    sizes = np.where(counts > 0, counts + 2, 0)
    text = np.repeat(np.arange(len(counts)), sizes)
    ends = offsets(sizes)
    sequence = np.empty(ends[-1], np.uint64)
    first, last = ends[:-1][counts > 0], ends[1:][counts > 0] - 1
    inner = np.ones(len(sequence), bool)
    inner[first] = inner[last] = False
    sequence[first], sequence[last], sequence[inner] = START, END, hash_words(words)
    return sequence, text, counts


def _keys(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and where those of each item of the sequence and of
    each pair (an item and the one before it) stand among them. The first key is for all words."""
    pairs = mixed(mixed(sequence[:-1]) * MIX + sequence[1:])
    keys, at = np.unique(np.concatenate(([ALL], sequence, pairs)), return_inverse=True)
    at = at.astype(np.int32)
    return keys, at[: len(sequence) + 1], at[len(sequence) + 1 :]


def _own(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often the text of each item has that item."""
    codes = pd.factorize(text * (at.max(initial=0) + 1) + at)[0]
    return np.bincount(codes)[codes] if len(codes) else codes


def _requests(sequence: np.ndarray, text: np.ndarray, wanted: np.ndarray, parts: int) -> tuple[np.ndarray, ...]:
    """The slice's keys and where its words and pairs stand among them; how often it has each
    key in target documents and in all; the part of each key; and the order in which the
    slice asks for them. Equal counts stand together there, which takes far less room."""
    keys, words, pairs = _keys(sequence)
    inside = text[1:] == text[:-1]
    counts = []
    for weight in (wanted[text].astype(float), np.ones(len(text))):
        total = np.bincount(words[1:], weight, len(keys)) + np.bincount(pairs[inside], weight[1:][inside], len(keys))
        total[words[0]] += weight[sequence != START].sum()
        counts.append(total.astype(np.int64))
    part = (((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int32)
    return keys, words, pairs, *counts, part, np.lexsort((keys, *counts, part))


def _ask(key: tuple, rows: pa.Table, parts: int) -> pa.Table:
    """One row for each part of the keys in which this slice has some."""
    _, texts, wanted = _read(rows)
    sequence, text, _ = _sequence(texts)
    keys, _, _, target, every, part, order = _requests(sequence, text, wanted, parts)
    part = part[order]
    first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    ends = pa.array(np.append(first, len(keys)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(v[order])) for v in (keys.view(np.int64), target, every)]
    slices = pa.array(np.full(len(first), key[0].as_py()))
    return pa.table([pa.array(part[first]), slices, *lists], ["part", "slice", "keys", "target", "every"])


def _answer(asked: pa.Table) -> pa.Table:
    """The sums over all slices, in the order of each slice's keys."""
    flat = lambda name: asked.column(name).combine_chunks().flatten().to_numpy()
    lengths = asked.column("keys").combine_chunks().value_lengths().to_numpy()
    codes = pd.factorize(flat("keys"))[0]
    sums = [np.bincount(codes, flat(name)).astype(np.int64)[codes] for name in ("target", "every")]
    ends = pa.array(offsets(lengths).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in sums]
    return pa.table([asked.column("part"), asked.column("slice"), *lists], ["part", "slice", "target", "every"])


def _blocks(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Texts in a row, from the first up to the last of a block, so that a block has about
    BLOCK_WORDS words; a longer text comes alone."""
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_WORDS, side="right")) - 1)
        yield first, last
        first = last


def _block_losses(text: np.ndarray, words: np.ndarray, pairs: np.ndarray, wanted: np.ndarray, all_words: int, target: np.ndarray, every: np.ndarray) -> list[np.ndarray]:
    """Mean losses of each text under the target and the background model, without its own
    words. ``words`` and ``pairs`` say where those of the texts stand among the counts, and
    ``all_words`` where the count of all words stands."""
    inside = text[1:] == text[:-1]
    text_of = text[1:][inside]
    here, lengths = wanted[text_of], np.bincount(text_of, minlength=len(wanted))
    own_word, own_pair = _own(text, words), _own(text[1:], pairs)

    def counts(total: np.ndarray, own: float | np.ndarray) -> list[np.ndarray]:
        return [
            total[all_words] - own * lengths[text_of].astype(float),
            total[words[1:][inside]] - own * own_word[1:][inside],
            total[words[:-1][inside]] - own * own_word[:-1][inside],
            total[pairs[inside]] - own * own_pair[inside],
        ]

    (size_t, word_t, before_t, pair_t), (size_e, word_e, before_e, pair_e) = counts(target, here), counts(every, 1.0)
    # words that no other document has count as one word together
    shared = np.maximum(word_e, 1) / (size_e + 1)
    scale = size_t / np.maximum(size_e, 1)

    def loss(size: np.ndarray, word: np.ndarray, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
        alone = (1 - VOCABULARY_WEIGHT) * word / np.maximum(size, 1) + VOCABULARY_WEIGHT * shared
        return -np.log((pair + WORD_WEIGHT * alone) / (before + WORD_WEIGHT))

    background = loss(size_e, word_e, before_e * scale, pair_e * scale)
    # without any other target document there is nothing to be close to
    closeness = np.where(size_t > 0, loss(size_t, word_t, before_t, pair_t), background)
    return [np.bincount(text_of, v, len(wanted)) / np.maximum(lengths, 1) for v in (closeness, background)]


def _score(rows: pa.Table, answers: pa.Table, parts: int) -> pa.Table:
    """Losses of each document in a slice under both models, without its own words, worked
    out for a block of texts at a time."""
    ids, texts, wanted = _read(rows)
    sequence, text, n_words = _sequence(texts)
    words, pairs, order = itemgetter(1, 2, -1)(_requests(sequence, text, wanted, parts))
    del texts, sequence
    answers = answers.sort_by("part")
    target, every = np.empty(len(order)), np.empty(len(order))
    for total, name in ((target, "target"), (every, "every")):
        total[order] = answers.column(name).combine_chunks().flatten().to_numpy()
    del answers, order

    ends = offsets(np.where(n_words > 0, n_words + 2, 0))
    means = np.zeros((2, len(n_words)))
    for first, last in _blocks(ends):
        a, b = ends[first], ends[last]
        if a < b:
            means[:, first:last] = _block_losses(text[a:b] - first, words[a + 1 : b + 1], pairs[a : b - 1], wanted[first:last], words[0], target, every)
    return pa.table([ids, pa.array(n_words.astype(np.int64)), *map(pa.array, means), pa.array(means[1] - means[0])], ["doc_id", "n_words", "target_loss", "background_loss", "score"])


def score_domain(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_words, target_loss, background_loss, score)`` for each row of ``docs``
    (doc_id, text; other columns are ignored), losses in nats per word; a higher score is
    closer to the documents whose doc_id is in ``target``. Texts that are NULL or without
    words score 0, and so do all without other target documents. Rows that repeat a doc_id
    are documents of their own, each in the target if the id is."""
    text, key = F.col("text").cast("string"), F.col("doc_id").cast("long")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    slices, parts = 1 + size // SLICE_BYTES, 1 + size // PART_BYTES
    place = lambda k: F.pmod(F.xxhash64(k), F.lit(slices)).alias("slice")
    named = docs.select(place(F.coalesce(key, F.xxhash64(text))), key.alias("doc_id"), text.alias("text"), F.lit(False).alias("mark"))
    marks = target.select(place(key), key.alias("doc_id"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("mark"))
    rows = named.union(marks.where("doc_id IS NOT NULL").distinct()).groupBy("slice")

    asked = rows.applyInArrow(lambda key, rows: _ask(key, rows, parts), ASKED)
    answers = asked.groupBy("part").applyInArrow(_answer, ANSWERS)
    return rows.cogroup(answers.groupBy("slice")).applyInArrow(lambda rows, answers: _score(rows, answers, parts), SCORES)
