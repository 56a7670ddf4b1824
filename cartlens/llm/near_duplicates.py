"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct shingles (runs of a few lower-cased words). Each register of a sketch keeps the smallest of the set's hashes on an
exponentially spaced scale, cut to 16 bits: registers of a union are the larger
ones of both sides, and two sets agree on a register about as often as their
Jaccard similarity. Documents that agree on all registers of a band meet in a
bucket; the registers of both sketches then estimate the similarity of a pair by
maximum likelihood, and the full sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cartlens.llm.components import components
from cartlens.llm.staging import staged
from cartlens.llm.text import MIX, hash_words, mixed, offsets, split_words, text_slices

SHINGLE = 3
PERCENT = 85

# A pair at similarity 0.85 shares all 5 registers of a band with probability 0.44, so 32
# bands miss it with probability 7e-9; at 0.8 it is 3e-6.
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
# Scale of the registers: value k stands for hashes near BASE**-k / RATE.
BASE, RATE, TOP = 1.001, 20.0, 65535
# Pairs whose estimate lies this many standard errors under the threshold go.
SLACK = 5.0

SETS_SCHEMA = "doc_id long, n_shingles long, set_key binary, bands array<long>"
POOL_SCHEMA = "node long, size long, shingles array<long>, sketch binary, parity array<long>"
# Bits that tell whether an odd number of a set's shingles fall on them. Two sets differ
# by at least as many shingles as bits.
PARITY_BITS = 1024


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and their number per
    text. A text of fewer than ``size`` words is one shingle, an empty one has none."""
    words, counts = split_words(texts, lower=True)
    hashes, starts = hash_words(words), offsets(counts)
    left = np.repeat(starts[1:], counts) - np.arange(len(hashes))
    shingles = hashes.copy()
    for step in range(1, size):
        inside = np.flatnonzero(left > step)
        shingles[inside] = mixed(shingles[inside] * MIX + hashes[inside + step])
    sets = []
    for start, count in zip(starts[:-1], counts, strict=True):
        sets.append(np.unique(shingles[start : start + min(count, max(count - size + 1, 1))]))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.array([len(s) for s in sets])


def sketches(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row of registers for each set that isn't empty."""
    rng = np.random.default_rng(20)
    factors = rng.integers(1, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)
    items = (values >> np.uint64(32)).astype(np.uint32)
    starts = offsets(counts[counts > 0])[:-1]
    least = np.empty((REGISTERS, len(starts)), np.uint32)
    if len(starts):
        for k in range(REGISTERS):
            least[k] = np.minimum.reduceat((items ^ shifts[k]) * factors[k], starts)
    waits = -np.log1p(-(least.T + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(BASE)), 0, TOP).astype(np.uint16)


def _set_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size, digest and band values of each document's set."""
    for batch in text_slices(batches):
        values, counts = shingle_sets(batch.column("text"), size)
        starts = offsets(counts)
        registers = sketches(values, counts).astype(np.uint64).reshape(-1, BANDS, ROWS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(registers), 1))
        for k in range(ROWS):
            bands = mixed(bands * MIX + registers[:, :, k])
        keys = [
            xxhash.xxh3_128_digest(values[a:b].tobytes()) if b > a else None
            for a, b in zip(starts[:-1], starts[1:], strict=True)
        ]
        ends = offsets(np.where(counts > 0, BANDS, 0)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
            ],
            ["doc_id", "n_shingles", "set_key", "bands"],
        )


def _pool_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Full set and sketch of each document; these documents have words."""
    for batch in text_slices(batches):
        values, counts = shingle_sets(batch.column("text"), size)
        cells = np.repeat(np.arange(len(counts)), counts) * PARITY_BITS + (values % PARITY_BITS).astype(np.int64)
        odd = np.bincount(cells, minlength=len(counts) * PARITY_BITS).astype(np.uint8) & 1
        parity = np.packbits(odd).view(np.int64).reshape(len(counts), -1)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.ListArray.from_arrays(
                    pa.array(offsets(counts).astype(np.int32)), pa.array(values.view(np.int64))
                ),
                pa.array([row.tobytes() for row in sketches(values, counts)], pa.binary()),
                pa.array(list(parity), pa.list_(pa.int64())),
            ],
            ["node", "size", "shingles", "sketch", "parity"],
        )


def estimate_similarity(more: np.ndarray, less: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarities that make the registers most likely: of REGISTERS,
    ``more`` are larger in set a and ``less`` are larger in set b."""
    share_a, share_b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    low, high = np.zeros(len(more)), np.minimum(share_a / share_b, share_b / share_a)

    def larger(part: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(part, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    def likelihood(j: np.ndarray) -> np.ndarray:
        a, b = larger(share_a - share_b * j), larger(share_b - share_a * j)
        same = np.clip(1 - a - b, 1e-12, 1)
        return more * np.log(a) + less * np.log(b) + (REGISTERS - more - less) * np.log(same)

    for _ in range(40):  # the likelihood has one peak: narrow the range around it
        third = (high - low) / 3
        up = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(up, low + third, low), np.where(up, high, high - third)
    return (low + high) / 2


@F.pandas_udf(DoubleType())
def _estimated(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    if a.empty:
        return pd.Series([], dtype=float)
    x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, REGISTERS) for s in (a, b))
    return pd.Series(
        estimate_similarity((x > y).sum(1), (x < y).sum(1), size_a.to_numpy(float), size_b.to_numpy(float))
    )


def _links(pairs: DataFrame, pool: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar: estimated, then confirmed."""
    columns = ["size", "shingles", "sketch"]
    side = lambda x: pool.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns))
    limit = percent / 100
    floor = limit - SLACK * (limit * (1 - limit) / REGISTERS) ** 0.5
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    likely = both.where(_estimated("sketch_a", "sketch_b", "size_a", "size_b") >= floor)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return likely.where((100 + percent) * common >= percent * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def _could_link(x: str, y: str, percent: int):
    """False where the shingles that a document shares with any other document of the
    buckets are too few for the pair, whatever the two have in common."""
    shared = F.least(f"{x}.shared", f"{y}.shared")
    return (100 + percent) * shared >= percent * (F.col(f"{x}.size") + F.col(f"{y}.size"))


def _could_match(x: str, y: str, percent: int):
    """False where the parities of the two sets differ in too many bits."""
    bits = [F.bit_count(F.col(f"{x}.parity")[k].bitwiseXOR(F.col(f"{y}.parity")[k])) for k in range(PARITY_BITS // 64)]
    differ = F.coalesce(reduce(add, bits), F.lit(0))
    return (100 - percent) * (F.col(f"{x}.size") + F.col(f"{y}.size")) >= (100 + percent) * differ


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs`` (doc_id,
    text; other columns are ignored).

    Documents are linked when their sets of ``size``-word shingles have
    ``100 * common >= percent * all``; a shorter text is one shingle.
    component_id is the smallest doc_id that links lead to. NULL or empty texts
    have no shingles and no links. Rows without a doc_id have no links and no
    component and count as kept. Rows that repeat a doc_id are one document.

    Equal sets are grouped first. In each bucket every document is then compared
    with one leader, the document with the fewest shingles of its own, which joins
    a group of copies in a number of pairs that grows with its size. What is still
    apart in a bucket is compared in full, but for pairs that can't be similar.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = staged(docs.mapInArrow(lambda rows: _set_rows(rows, size), SETS_SCHEMA), "sets")
    linked = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = linked.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    firsts = linked.join(classes, "set_key").where("doc_id = node")
    members = firsts.select("node", F.explode("bands").alias("band")).distinct()
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = staged(members.join(shared, "band"), "buckets")

    crowd = members.select(F.col("node").alias("doc_id")).distinct()
    pool = docs.join(crowd, "doc_id", "left_semi").mapInArrow(lambda rows: _pool_rows(rows, size), POOL_SCHEMA)
    pool = staged(pool.where("size > 0"), "pool")
    own = (
        pool.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("n"))
        .where("n = 1")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    # a repeated doc_id may have several sets; no bound holds for these
    nodes = pool.groupBy("node").agg(
        F.min("size").alias("size"), F.max("size").alias("most"), F.any_value("parity").alias("parity"), F.count("*").alias("sets")
    )
    nodes = nodes.join(own, "node", "left").withColumn("own", F.when(F.col("sets") == 1, F.coalesce("own", F.lit(0))))
    sizes = nodes.select("node", "size", (F.col("most") - F.coalesce("own", F.lit(0))).alias("shared"))
    members = staged(members.join(sizes, "node"), "buckets")

    leaders = members.groupBy("band").agg(
        F.min(F.struct((-F.col("shared") / F.col("size")).alias("rank"), "node", "size", "shared")).alias("leader")
    ).select("band", "leader.*")
    star = members.alias("x").join(leaders.alias("y"), "band").where("x.node != y.node")
    star = star.where(_could_link("x", "y", percent))
    pairs = star.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()
    links = staged(_links(pairs, pool, percent), "links")

    found = components(links)
    labelled = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = labelled.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high")
    parity = nodes.select("node", F.when(F.col("sets") == 1, F.col("parity")).alias("parity"))
    rest = staged(labelled.join(split.select("band"), "band").join(parity, "node"), "buckets")
    apart = rest.alias("x").join(rest.alias("y"), "band").where("x.node > y.node AND x.component != y.component")
    apart = apart.where(_could_link("x", "y", percent) & _could_match("x", "y", percent))
    more = apart.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti")
    found = components(links.union(_links(more, pool, percent)))

    classes = classes.join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    out = sets.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
