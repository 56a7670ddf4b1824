"""A Merkle manifest of a table of documents, to prove that a row belongs to it.

Every row has a digest, its leaf. The leaves of a source, in order of doc_id, are hashed
by threes, and these digests by threes again, until one is left: the source's root. The
roots of all sources give the root of the table in the same way. Whoever holds that one
digest can check a single row, given the digests that it was hashed with on the way up.

The manifest keeps what each digest was made from. A request for a leaf's proof descends
from the root: at each digest, the base-3 digits of the leaf's rank tell which part to
follow, and the other parts are collected. Read backwards, they are the proof.

Six levels are stored and followed at once, so a table of any size takes few steps, and
no task ever holds more than the 729 digests under one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartlens.llm.staging import staged

WIDTH = 3
LEVELS = 6
SPAN = WIDTH**LEVELS

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "struct<before: string, after: string>"


def leaf(columns: dict[str, Column] | None = None) -> Column:
    """The digest of a row: SHA-256 of its values, each with its length in bytes, a
    missing one as "-". ``columns`` stand in for those of the same name."""
    values = [(columns or {}).get(c, F.col(c)).cast("string") for c in COLUMNS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], height: int) -> list[list[str]]:
    """``digests`` and the ``height`` levels above them."""
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        levels.append([_digest("".join(below[k : k + WIDTH])) for k in range(0, len(below), WIDTH)])
    return levels


@dataclass(frozen=True)
class Manifest:
    """``leaves`` (source, doc_id, leaf, tree, rank) tells where each row stands: tree is the
    number of its source. ``sources`` and ``tables`` hold, from the leaves and from the
    roots of the sources up, what each digest was made from. ``root`` is NULL without rows."""

    leaves: DataFrame
    sources: list[DataFrame]
    tables: list[DataFrame]
    root: str | None


def _numbered(leaves: DataFrame) -> DataFrame:
    """Each row's source as a number and its place in the source, both in order. The table
    is sorted in ranges; only the ends of each range are put in relation to each other."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, source, tree, rank = TaskContext.get().partitionId(), None, -1, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            sources = batch.column("source")
            codes = sources.dictionary_encode(null_encoding="encode").indices.to_numpy()
            new = np.concatenate(([tree < 0 or sources[0].as_py() != source], codes[1:] != codes[:-1]))
            places, trees = np.arange(batch.num_rows), tree + np.cumsum(new)
            starts = np.maximum.accumulate(np.where(new, places, -1))
            ranks = np.where(starts < 0, rank + places, places - starts)
            source, tree, rank = sources[-1].as_py(), int(trees[-1]), int(ranks[-1]) + 1
            added = [pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(trees), pa.array(ranks)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "part", "local_tree", "local_rank"])

    schema = "source string, doc_id long, leaf string, part int, local_tree long, local_rank long"
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("leaf")]
    ranged = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    local = staged(ranged.mapInArrow(number, schema), "leaves")

    at = F.struct("local_tree", "local_rank")
    ends = local.groupBy("part").agg(
        F.min_by(F.struct("source"), at).alias("first"), F.max_by(F.struct("source"), at).alias("last"), F.max(at).alias("end")
    )
    shift, rows, tree, rank, last = [], ends.orderBy("part").collect(), -1, 0, None
    for row in rows:  # one row for each range
        goes_on = last is not None and row["first"] == last
        tree += 0 if goes_on else 1
        carried = rank if goes_on else 0
        shift.append((row["part"], tree, carried))
        rank = row["end"]["local_rank"] + 1 + (carried if row["end"]["local_tree"] == 0 else 0)
        tree, last = tree + row["end"]["local_tree"], row["last"]
    shift = leaves.sparkSession.createDataFrame(shift, "part int, tree_shift long, rank_shift long")
    moved = F.col("local_rank") + F.when(F.col("local_tree") == 0, F.col("rank_shift")).otherwise(0)
    numbered = local.join(F.broadcast(shift), "part")
    return numbered.select("source", "doc_id", "leaf", (F.col("local_tree") + F.col("tree_shift")).alias("tree"), moved.alias("rank"))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Tables (tree, rank, digest, parts, height), from the bottom to one digest for each
    tree: ``digest`` is ``height`` levels above ``parts``. ``nodes`` is (tree, rank, digest)."""

    @F.pandas_udf(StringType())
    def top(parts: pd.Series, height: pd.Series) -> pd.Series:
        return pd.Series([_levels(list(p), h)[-1][0] for p, h in zip(parts, height, strict=True)], dtype=object)

    tables = []
    while True:
        block = F.floor(F.col("rank") / SPAN).alias("rank")
        parts = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"]
        blocks = nodes.groupBy("tree", block).agg(parts.alias("parts"))
        sizes = nodes.groupBy("tree").agg((F.max("rank") + 1).alias("size"))
        # the top of a small tree is reached early; below a larger one all levels are full
        lower = F.array(*(F.lit(WIDTH**k) for k in range(LEVELS)))
        blocks = blocks.join(sizes, "tree").withColumn("height", F.size(F.filter(lower, lambda n: n < F.col("size"))))
        blocks = staged(blocks.select("tree", "rank", top("parts", "height").alias("digest"), "parts", "height", "size"), "digests")
        tables.append(blocks.drop("size"))
        if (blocks.agg(F.max("size")).first()[0] or 0) <= SPAN:
            return tables
        nodes = blocks.select("tree", "rank", "digest")


def build_manifest(docs: DataFrame) -> Manifest:
    """The manifest of ``docs`` (COLUMNS; others are ignored). Rows with equal doc_id are
    ordered by their leaves; a missing source is the first of all and a missing doc_id the
    first of its source. Equal rows have equal leaves, each with a place of its own."""
    leaves = staged(_numbered(docs.select(F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id"), leaf().alias("leaf"))), "leaves")
    sources = _grow(leaves.select("tree", "rank", F.col("leaf").alias("digest")))
    tables = _grow(sources[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), "digest"))
    top = tables[-1].select("digest").first()
    return Manifest(leaves, sources, tables, top[0] if top else None)


def _picked(parts: list[str], height: int, picks: np.ndarray) -> Iterator[list[tuple[str, str]]]:
    """For each pick among ``parts``, what it is hashed with, from the bottom up."""
    levels = _levels(parts, height)[:-1]
    for pick in picks.tolist():
        steps = []
        for level in levels:
            begin = pick - pick % WIDTH
            steps.append(("".join(level[begin:pick]), "".join(level[pick + 1 : begin + WIDTH])))
            pick //= WIDTH
        yield steps


def _descend(state: DataFrame, tables: list[DataFrame], wanted: DataFrame) -> DataFrame:
    """From digests (tree, digest, subroot, proof) at the top of ``tables`` to ``wanted``
    (tree, rank, request) at the bottom: (tree, rank, digest, subroot, proof, request).
    Requests that pass through the same digest travel together."""
    asked = []
    for _ in tables:
        picks = F.collect_list(F.struct((F.col("rank") % SPAN).alias("pick"), "request")).alias("request")
        asked.append(staged(wanted.groupBy("tree", F.floor(F.col("rank") / SPAN).alias("rank")).agg(picks), "requests"))
        wanted = asked[-1].select("tree", "rank", F.lit(None).cast("boolean").alias("request"))

    state = state.withColumn("rank", F.lit(0).cast("long"))
    for table, picks in zip(reversed(tables), reversed(asked), strict=True):
        kind = picks.schema["request"].dataType.elementType["request"].dataType
        # a digest stands for the same parts wherever it occurs
        parts = table.select("digest", "parts", "height").dropDuplicates(["digest"])
        rows = state.select("tree", "rank", "digest", "subroot", "proof").join(picks, ["tree", "rank"]).join(parts, "digest")

        def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1)
                    chosen = row.column("request").flatten()
                    picks, parts = chosen.field("pick").to_numpy(), row.column("parts")[0].as_py()
                    proof = [(s["before"], s["after"]) for s in row.column("proof")[0].as_py()]
                    below = [steps + proof for steps in _picked(parts, row.column("height")[0].as_py(), picks)]
                    before, after = ([step[side] for steps in below for step in steps] for side in (0, 1))
                    ends = np.concatenate(([0], np.cumsum([len(steps) for steps in below]))).astype(np.int32)
                    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
                    same = pa.array(np.zeros(len(picks), np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [
                            row.column("tree").take(same),
                            pa.array(row.column("rank")[0].as_py() * SPAN + picks),
                            pa.array([parts[p] for p in picks], pa.string()),
                            row.column("subroot").take(same),
                            pa.ListArray.from_arrays(pa.array(ends), steps),
                            chosen.field("request"),
                        ],
                        ["tree", "rank", "digest", "subroot", "proof", "request"],
                    )

        schema = f"tree long, rank long, digest string, subroot string, proof array<{STEP}>, request {kind.simpleString()}"
        state = rows.mapInArrow(follow, schema)
    return state


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``requests`` (leaf and any other columns) with ``subroot``, ``root`` and ``proof``:
    the digests before and after the leaf, then before and after each digest above it, up to
    the root. A leaf that isn't in the manifest has no row; one that stands in several
    places has one for each."""
    requests = requests.select("leaf", F.struct(*requests.columns).alias("request"))
    wanted = manifest.leaves.select("leaf", "tree", "rank").join(requests, "leaf").drop("leaf")
    nothing = F.array().cast(f"array<{STEP}>")
    state = manifest.tables[-1].select("tree", "digest", F.lit(None).cast("string").alias("subroot"), nothing.alias("proof"))
    trees = wanted.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("rank"), F.lit(None).cast("boolean").alias("request")).distinct()
    state = _descend(state, manifest.tables, trees).select(F.col("rank").alias("tree"), "digest", F.col("digest").alias("subroot"), "proof")
    return _descend(state, manifest.sources, wanted).select("request.*", "subroot", F.lit(manifest.root).cast("string").alias("root"), "proof")


def siblings(proof: str = "proof") -> Column:
    """All digests of a proof in a row, as text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def fold(digest: Column, proof: str = "proof") -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))
