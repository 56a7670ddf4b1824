"""Token ids of a corpus in compact files.

Ids are written with a canonical Huffman code from their counts in the whole corpus; no
code is longer than ``LONGEST`` bits, so one look into a table decodes an id. A folder
holds two Parquet tables:

- ``codebook``: ``id`` and the ``length`` of its code; codes follow from the lengths.
- ``shards``: runs of documents in ascending doc_id order. ``start`` counts the ids of
  all earlier documents, ``doc_ids`` and ``n_tokens`` list the run's documents, ``bits``
  has the codes, and ``checkpoints`` the bit where each block of ``BLOCK`` ids begins.
  Blocks are decoded independently of each other.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.staging import staged
from cartlens.llm.text import offsets, text_slices
from cartlens.llm.units import gather, text_units

LONGEST = 18
BLOCK = 512
SLICE_BYTES = 8 << 20
SHARD_BYTES = 8 << 20

ENCODED = "part int, before long, doc_id long, n_tokens long, ids binary"
SHARDS = "start long, doc_ids array<long>, n_tokens array<long>, checkpoints array<long>, bits binary"
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits per symbol of the best code that keeps to LONGEST bits; 0 for symbols that
    don't occur. Package-merge: in each of LONGEST rounds the cheapest pairs of the
    round before compete with the single symbols."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights, pairs, rounds = counts[used].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(LONGEST):
        merged = np.concatenate((weights, pairs))
        order = np.argsort(merged, kind="stable")
        rounds.append(order < len(weights))
        pairs = merged[order][: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(weights) - 2
    for single in reversed(rounds):
        n = int(single[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of each symbol, and the decoding table: for every LONGEST bits, the
    symbol whose code they begin with, times 32, plus the code's length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (LONGEST - lengths[order])
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = offsets(spans)[:-1] >> (LONGEST - lengths[order])
    table = np.zeros(1 << LONGEST, np.int64)
    filled = np.repeat(order * 32 + lengths[order], spans)
    table[: len(filled)] = filled
    return codes, table


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` as bits, highest first, and the first bit of each block."""
    sizes = lengths[ids]
    ends = offsets(sizes)
    word, bit = ends[:-1] >> 5, ends[:-1] & 31
    # a code lies in a 32-bit word and perhaps the next one
    both = codes[ids] << (64 - bit - sizes).astype(np.uint64)
    out = np.zeros(int(ends[-1] >> 5) + 3, np.uint64)
    if len(ids):
        firsts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        out[word[firsts]] += np.add.reduceat(both >> np.uint64(32), firsts)
        out[word[firsts] + 1] += np.add.reduceat(both & np.uint64(0xFFFFFFFF), firsts)
    return out.astype(">u4").tobytes(), ends[:-1][::BLOCK]


def unpack(bits: bytes, checkpoints: np.ndarray, total: int, table: np.ndarray) -> np.ndarray:
    """The ``total`` ids that pack() wrote: all blocks advance by one id at a time."""
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    ids = np.zeros((len(checkpoints), BLOCK), np.uint32)
    at = checkpoints.copy()
    for k in range(min(BLOCK, total)):
        if k == total - (len(checkpoints) - 1) * BLOCK:
            at = at[:-1]  # the last block may be shorter
        word, bit = at >> 5, (at & 31).astype(np.uint64)
        window = (words[word] << np.uint64(32)) | words[word + 1]
        entry = table[(window << bit) >> np.uint64(64 - LONGEST)]
        ids[: len(at), k] = entry >> 5
        at = at + (entry & 31)
    return ids.ravel()[:total]


class WordEncoder:
    """Encodes distinct units of text with a byte-level BPE definition of the tokenizers
    library. A unit that is a single word goes straight to the library's merge model,
    which takes a third of the time of a whole encoding."""

    # One match of the byte-level split: letters after at most one space, or marks.
    WORD = regex.compile(r" ?\p{L}+|[!-/:-@\[-`{-~]+")

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        split = self.tokenizer.pre_tokenizer
        if not (
            isinstance(self.tokenizer.model, models.BPE)
            and isinstance(split, pre_tokenizers.ByteLevel)
            and split.use_regex
            and not split.add_prefix_space
            and self.tokenizer.normalizer is None
        ):
            raise ValueError("the tokenizer must be a byte-level BPE with its standard split and no normalizer")
        # The model writes printable Latin-1 bytes as themselves and all others, in
        # order, as the characters from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        other = iter(range(256, 512))
        self.letters = "".join(chr(b if b in shown else next(other)) for b in range(256))

    def encode(self, units: list[bytes]) -> list[list[int]]:
        """The token ids of each unit."""
        tokenize, letters, word = self.tokenizer.model.tokenize, self.letters, self.WORD
        found: list[list[int]] = [[]] * len(units)
        rest, texts = [], []
        for k, unit in enumerate(units):
            text = unit.decode("utf-8", "replace")
            if word.fullmatch(text):
                found[k] = [t.id for t in tokenize(codecs.charmap_decode(unit, "strict", letters)[0])]
            else:
                rest.append(k)
                texts.append(text)
        for k, encoding in zip(rest, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            found[k] = encoding.ids
        return found


def _tokenized(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Ids of each document in order; ``before`` counts the ids before it in its part."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        small = max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 65536
        known: dict[bytes, int] = {}
        flat, bounds, before = np.zeros(0, np.uint32), np.zeros(1, np.int64), 0
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            units, order, counts = text_units(batch.column("text"), marks=True)
            new = [u for u in units if u not in known]
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            found = encoder.encode(new)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.concatenate((flat, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())))
            bounds = np.concatenate((bounds, bounds[-1] + np.cumsum(sizes)))
            numbers = np.fromiter(map(known.__getitem__, units), np.int64, len(units))
            ids, starts = gather(flat, bounds, numbers[order] if len(order) else order)
            starts = starts[offsets(counts)]
            rows = [np.append(ids[a:b], np.uint32(end_id)) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            sizes = np.array([len(r) for r in rows])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(rows), TaskContext.get().partitionId()), pa.int32()),
                    pa.array(before + offsets(sizes)[:-1]),
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array([r.astype("<u2" if small else "<u4").tobytes() for r in rows], pa.binary()),
                ],
                ["part", "before", "doc_id", "n_tokens", "ids"],
            )
            before += int(sizes.sum())

    return docs.mapInArrow(encode, ENCODED)


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    """All ids of the batch in a row; two or four bytes each, as their number tells."""
    data, total = b"".join(batch.column("ids").to_pylist()), int(np.sum(batch.column("n_tokens").to_numpy()))
    return np.frombuffer(data, "<u2" if len(data) == 2 * total else "<u4")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in text_slices(batches, "ids"):
        new = np.bincount(_ids(batch), minlength=len(counts))
        new[: len(counts)] += counts
        counts = new
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["id", "n"])


def write_tokens(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 0) -> None:
    """Tokenise ``docs`` (doc_id, text; other columns are ignored) with a byte-level BPE
    definition in the tokenizers library's JSON, without special tokens, end each document with ``end_id``, and write all
    ids to ``path`` in ascending doc_id order. NULL texts are empty; rows without a
    doc_id come first; rows that repeat one are written each."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    encoded = staged(_tokenized(docs, tokenizer_json, end_id), "tokens")

    # one row for each part, and one for each id of the vocabulary
    parts = encoded.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").toPandas()
    parts["first"] = parts["n"].cumsum() - parts["n"]
    counts = encoded.mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    totals[counts["id"].to_numpy(int)] = counts["n"]
    lengths = code_lengths(totals)
    spark = docs.sparkSession
    book = spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id int, length int")
    book.coalesce(1).write.parquet(f"{path}/codebook")
    shared = spark.sparkContext.broadcast((lengths, dict(zip(parts["part"].tolist(), parts["first"].tolist(), strict=True))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first = shared.value
        codes, _ = canonical_codes(lengths)
        for batch in text_slices(batches, "ids", SHARD_BYTES):
            part, before = batch.column("part").to_pylist(), batch.column("before").to_pylist()
            sizes = batch.column("n_tokens").to_pylist()
            # a shard is a run without a gap
            cuts = [k for k in range(1, len(part)) if (part[k], before[k]) != (part[k - 1], before[k - 1] + sizes[k - 1])]
            for a, b in zip([0, *cuts], [*cuts, len(part)], strict=True):
                run = batch.slice(a, b - a)
                bits, checkpoints = pack(_ids(run), codes, lengths)
                row = [first[part[a]] + before[a], run.column("doc_id").to_pylist(), sizes[a:b], checkpoints.tolist(), bits]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip(row, SHARD_TYPES, strict=True)],
                    ["start", "doc_ids", "n_tokens", "checkpoints", "bits"],
                )

    encoded.sortWithinPartitions("part", "before").mapInArrow(write, SHARDS).write.option(
        "compression", "none"
    ).parquet(f"{path}/shards")


SHARD_TYPES = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` for each document in a folder that
    write_tokens() made; ``ids`` are little-endian unsigned 32-bit integers."""
    book = spark.read.parquet(f"{path}/codebook").toPandas()
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, np.int64)
    lengths[book["id"].to_numpy(int)] = book["length"]
    shared = spark.sparkContext.broadcast(lengths)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = canonical_codes(shared.value)
        for batch in batches:
            for shard in batch.to_pylist():
                ends = offsets(np.array(shard["n_tokens"], np.int64))
                ids = unpack(shard["bits"], np.array(shard["checkpoints"], np.int64), int(ends[-1]), table)
                data = memoryview(ids.astype("<u4").tobytes())
                texts = [bytes(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard["doc_ids"], pa.int64()),
                        pa.array(shard["start"] + ends[:-1]),
                        pa.array(shard["n_tokens"], pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return spark.read.schema(SHARDS).parquet(f"{path}/shards").mapInArrow(read, TOKENS)
