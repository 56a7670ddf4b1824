import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cartlens.llm.manifest import SPAN, build_manifest, fold, leaf, prove, siblings
from cartlens.llm.periodic_runs import find_runs
from cartlens.llm.quality import held_out
from cartlens.llm.quality_rules import FALLING, count_statistics, fit_trees, judge, train_rules

from . import brute


def runs_of(words):
    """Every run as (start, length, period), by trying all periods."""
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            smaller = any(all(words[k] == words[k + d] for k in range(i, i + length - d)) for d in range(1, q))
            if j > i and length >= max(6, 4 * q) and not smaller:
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def repeating(seed=3, n=400):
    """Made-up documents of few different words, many with a stretch that repeats."""
    rng = random.Random(seed)
    docs = []
    for i in range(n):
        w = [f"w{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(rng.randint(0, 120))]
        if w and i % 2:
            start, period = rng.randrange(len(w)), rng.randint(1, 12)
            w = [w[k] if k < start else w[start + (k - start) % period] for k in range(len(w)) if start + period <= len(w)]
        docs.append((i, rng.choice([" ", "\n", " \t "]).join(w)))
    return docs


def test_runs_match_all_periods(spark):
    docs = repeating()
    got = {r.doc_id: r for r in find_runs(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(got) == len(docs) and sum(len(r.runs) for r in got.values()) > 100
    for i, text in docs:
        words = text.split()
        want = runs_of(words)
        gone = {k for start, length, q in want for k in range(start + q, start + length)}
        assert [tuple(r) for r in got[i].runs] == want and got[i].n_words == len(words)
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_runs_of_odd_rows(spark):
    rows = brute.odd_rows()
    got = find_runs(spark.createDataFrame(rows, brute.SCHEMA)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert all((by_id[i].n_words, by_id[i].runs, by_id[i].collapsed) == (0, [], "") for i in range(3))
    assert [tuple(r) for r in by_id[8].runs] == [(0, 40000, 2)] and by_id[8].collapsed == "ab cd"
    assert find_runs(spark.createDataFrame([], brute.SCHEMA)).count() == 0


def digest(text):
    return sha256(text.encode()).hexdigest()


def proofs_of(digests):
    """The root of ``digests`` and, for each, what it is hashed with on the way there."""
    steps, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for k, at in enumerate(places):
            begin = at - at % 3
            steps[k].append("".join(digests[begin:at] + digests[at + 1 : begin + 3]))
            places[k] = at // 3
        digests = [digest("".join(digests[k : k + 3])) for k in range(0, len(digests), 3)]
    return digests[0], ["".join(s) for s in steps]


LEAVES = "doc_id long, source string, lang string, n_chars int, text string, tree int, request string"


def test_proofs_match_a_tree_built_by_hand(spark):
    rng = random.Random(8)
    sizes = {None: 2, "": 1, "a": SPAN * 3 + 5, "b": 1, "z": 28, "é": 9}
    rows = [(i, s, None if i % 5 else "en", i, f"t{i}\n", 1, "x") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, LEAVES).repartition(5)
    manifest = build_manifest(docs)
    asked = docs.withColumn("leaf", leaf()).select("leaf", "doc_id", "tree")
    got = {r.doc_id: r for r in prove(manifest, asked).select("*", siblings().alias("s"), fold(F.col("leaf")).alias("folded")).collect()}

    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    want, tops = {}, []
    for source in sizes:  # these stand in order
        ids = sorted(r[0] for r in rows if r[1] == source)
        by_id = {r[0]: digest("".join(map(part, r[:5]))) for r in rows if r[1] == source}
        top, steps = proofs_of([by_id[i] for i in ids])
        want |= {i: (by_id[i], top, s, len(tops)) for i, s in zip(ids, steps, strict=True)}
        tops.append(top)
    root, upper = proofs_of(tops)
    assert {i: (r.leaf, r.subroot, r.s) for i, r in got.items()} == {i: (a, b, s + upper[k]) for i, (a, b, s, k) in want.items()}
    assert {r.root for r in got.values()} == {r.folded for r in got.values()} == {root} == {manifest.root}

    few = prove(manifest, asked.where("doc_id % 100 = 7"))
    assert {(r.doc_id, r.proof == got[r.doc_id].proof) for r in few.collect()} == {(i, True) for i in got if i % 100 == 7}
    assert prove(manifest, asked.select(F.lit("no such leaf").alias("leaf"))).count() == 0


def test_manifest_of_odd_rows(spark):
    rows = [(1, "a", None, None, "x" * 500_000, 1, "x")] * 3 + [(None, None, None, None, None, 2, "y"), (2**60 + 1, "a", "", 0, "", 3, "z")]
    docs = spark.createDataFrame(rows, LEAVES)
    manifest = build_manifest(docs)
    found = prove(manifest, docs.select(leaf().alias("leaf"), "doc_id", "request").distinct())
    found = found.withColumn("ok", fold(F.col("leaf")) == F.col("root")).collect()
    assert sorted((r.doc_id or 0, r.request, r.ok) for r in found) == [(0, "y", True), *[(1, "x", True)] * 3, (2**60 + 1, "z", True)]
    empty = build_manifest(docs.limit(0))
    assert empty.root is None and prove(empty, docs.select(leaf().alias("leaf"))).count() == 0


def statistics_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines, again = set(), 0
    for line in (text or "").split("\n"):
        again += bool(line.strip(" \t\n\v\f\r")) and line in lines
        lines.add(line)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(repeated)]


def test_statistics_match_a_plain_count():
    texts = [t for _, t in [*brute.copies(n=20), *repeating(n=60)]]
    texts += [None, "", " \n\t", "a\n\na\n \n \nb\r\nb\r\nb", "$5 & <b>é 日本</b> | #1 * 100%", "x x x x"]
    found = count_statistics(pa.array(texts))
    assert [list(map(int, row)) for row in zip(*found.values(), strict=True)] == [statistics_of(t) for t in texts]


def test_scores_never_rise_with_falling_features():
    rng = np.random.default_rng(6)
    x = rng.random((4000, 6))
    # the labels suggest the opposite for the first column
    good = x[:, 0] + x[:, 4] - 0.5 * x[:, 1] + 0.2 * rng.random(4000) > 0.8
    trees = fit_trees(x, good)
    for column in range(FALLING):
        rows = np.repeat(rng.random((200, 6)), 50, axis=0)
        rows[:, column] = np.tile(np.linspace(-0.1, 1.1, 50), 200)
        assert (np.diff(trees.scores(rows).reshape(200, 50), axis=1) <= 1e-12).all()
    free = fit_trees(x, good, falling=0)
    assert ((free.scores(x) >= 0.5) == good).mean() > 0.95 > ((trees.scores(x) >= 0.5) == good).mean() > 0.6


def test_rules_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = judge(docs, train_rules(docs, labels.where(~held_out()))).where(held_out()).join(labels, "doc_id").collect()
    assert len(rows) > 100
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in rows) >= 0.95 * len(rows)


def test_rules_on_odd_rows(spark):
    long = " ".join(f"word{k}" for k in range(60))
    rows = [*brute.odd_rows(), (30, long, 1, None, None), (31, f"{long} {long}", 1, None, None)]
    docs = spark.createDataFrame(rows, brute.SCHEMA)
    trees = train_rules(docs, spark.createDataFrame([(None, 1), (1, None), (2, 5)], "doc_id long, quality int"))
    got = judge(docs, trees).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows) and {r.score for r in got} == {0.5}
    assert {i for i, r in by_id.items() if r.kept} == {30} and by_id[31].base_failed and not by_id[30].base_failed
    assert judge(docs.limit(0), trees).count() == 0
