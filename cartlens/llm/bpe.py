"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

The distinct words of a slice of the corpus lie in one chain of symbols. An inverted
index keeps, for every merge that is possible somewhere, the positions of its pair.
Merges are taken in rank order; each one joins its pair at all positions together and
looks up new pairs for the touched neighbours only.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text import offsets, text_slices
from cartlens.llm.units import gather, text_units

# How texts are split before merging: contractions, letters, digits, other characters,
# each with one space before it, and white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SLICE_BYTES = 8 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes words by the merges that ``ranks`` (token bytes to rank) implies."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.none = max(ranks.values()) + 1  # no merge; as a symbol, the end of a word
        self.pairs: dict[int, int] = {}

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair of symbols makes."""
        pairs, which = np.unique(left * (self.none + 1) + right, return_inverse=True)
        found = np.empty(len(pairs), np.int64)
        for k, pair in enumerate(pairs.tolist()):
            if (rank := self.pairs.get(pair)) is None:
                a, b = divmod(pair, self.none + 1)
                rank = self.none
                if a != self.none and b != self.none:
                    rank = self.ranks.get(self.tokens[a] + self.tokens[b], self.none)
                self.pairs[pair] = rank
            found[k] = rank
        return found[which]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each word begins, with the total
        at the end."""
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # a chain of symbols with an end symbol before, between and after the words
        symbols = np.full(len(data) + len(words) + 1, self.none)
        place = np.arange(len(data)) + np.repeat(np.arange(len(words)), sizes) + 1
        symbols[place] = self.single[data]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        merge = np.full(len(symbols), self.none)
        merge[:-1] = self._merges(symbols[:-1], symbols[1:])
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def enter(places: np.ndarray) -> None:
            places = places[merge[places] < self.none]
            order = np.argsort(merge[places], kind="stable")
            places, found = places[order], merge[places][order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for part in np.split(places, cuts) if len(places) else ():
                rank = int(merge[part[0]])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(part)

        enter(np.arange(len(symbols) - 1))
        while queue:
            rank = heapq.heappop(queue)
            parts = index.pop(rank)
            at = parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))
            at = at[merge[at] == rank]
            if not len(at):
                continue
            # of pairs that overlap, as in a run of one letter, every second one merges
            run = np.concatenate(([True], after[at[:-1]] != at[1:]))
            if not run.all():
                step = np.arange(len(at))
                at = at[(step - np.maximum.accumulate(np.where(run, step, 0))) % 2 == 0]
            gone = after[at]
            symbols[at], symbols[gone], merge[gone] = rank, -1, self.none
            after[at] = after[gone]
            before[after[at]] = at
            touched = np.concatenate((at, before[at]))
            merge[touched] = self._merges(symbols[touched], symbols[after[touched]])
            enter(np.unique(touched))
        ends = np.flatnonzero(symbols == self.none)
        left = np.cumsum(symbols >= 0)[ends] - np.arange(1, len(ends) + 1)
        return symbols[(symbols >= 0) & (symbols != self.none)], left


def encode_texts(texts: pa.Array, replay: MergeReplay, split: regex.Pattern) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text begins."""
    units, order, counts = text_units(texts)
    numbers: dict[str, int] = {}
    words = [[numbers.setdefault(w, len(numbers)) for w in split.findall(u.decode("utf-8", "replace"))] for u in units]
    flat, bounds = replay.encode([w.encode() for w in numbers])
    ids, starts = gather(flat, bounds, np.array([n for unit in words for n in unit], np.int64))
    ids, starts = gather(ids, starts[offsets(np.array([len(unit) for unit in words], np.int64))], order)
    return ids, starts[offsets(counts)]


def bpe_encode(docs: DataFrame, ranks: dict[bytes, int], split: str = SPLIT) -> DataFrame:
    """``(doc_id, ids)`` for each row of ``docs`` (doc_id, text; other columns are
    ignored): the token ids of the whole text, each match of ``split`` encoded for
    itself, without special tokens. NULL and empty texts have no ids."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay, pattern = MergeReplay(shared.value), regex.compile(split)
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, starts = encode_texts(batch.column("text"), replay, pattern)
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.mapInArrow(encode, docs.select("doc_id", F.array(F.lit(0)).alias("ids")).schema)


def bpe_decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``: the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        flat, bounds = np.frombuffer(b"".join(tokens), np.uint8), offsets(np.array([len(t) for t in tokens]))
        for batch in batches:
            out = []
            for row in range(batch.num_rows):
                ids = batch.column("ids").slice(row, 1).flatten().to_numpy()
                out.append(gather(flat, bounds, ids)[0].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, encoded.select("*", F.lit(b"").alias("decoded")).schema)
