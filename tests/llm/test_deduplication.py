import numpy as np
import pytest

from cartlens.llm.components import components
from cartlens.llm.near_duplicates import REGISTERS, estimate_similarity, near_duplicates, sketches
from cartlens.llm.repeated_passages import COVER, PERIOD, drop_repeated_passages

from . import brute


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, size, percent):
    docs = brute.copies()
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), size, percent).collect()
    want = brute.groups(docs, size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert len({c for _, c in want.values()}) < len(docs)


def test_near_duplicates_of_odd_rows(spark):
    rows = brute.odd_rows()
    got = near_duplicates(spark.createDataFrame(rows, brute.SCHEMA)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got if r.doc_id is not None}
    assert by_id[0].n_shingles == by_id[1].n_shingles == by_id[2].n_shingles == 0
    assert by_id[1].component_id == 1 and by_id[5].component_id == 4
    assert all(r.component_id is None and r.kept for r in got if r.doc_id is None)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], brute.SCHEMA)
    assert near_duplicates(docs).collect() == []
    assert drop_repeated_passages(docs).collect() == []


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    for share in (0.5, 0.85):
        items = rng.integers(0, 2**64, 4000, dtype=np.uint64)
        common = int(4000 * share)
        rest = (4000 - common) // 2
        a, b = items[: common + rest], np.concatenate((items[:common], items[common + rest :]))
        x, y = sketches(np.concatenate((a, b)), np.array([len(a), len(b)])).astype(int)
        got = estimate_similarity(*(np.array([v]) for v in ((x > y).sum(), (x < y).sum(), len(a), len(b))))[0]
        assert abs(got - share) < 5 * (share * (1 - share) / REGISTERS) ** 0.5


def test_components_follow_long_paths(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(60, 50), (50, 60), (70, 70), (60, 55)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, 50: 50, 55: 50, 60: 50}


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages_match_every_window(spark):
    docs = brute.copies(seed=2)
    got = drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    want = brute.without_repeats(docs)
    assert {r.doc_id: (r.n_removed, r.kept) for r in got} == want
    assert sum(n for n, _ in want.values()) > 1000


def test_repeated_passages_of_odd_rows(spark):
    rows = [*brute.odd_rows(), (20, "ab cd " * 30, 1, None, None)]
    got = drop_repeated_passages(spark.createDataFrame(rows, brute.SCHEMA)).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert (by_id[0].n_words, by_id[0].kept) == (0, "")
    assert by_id[8].n_removed == 0 and by_id[20].n_removed == 60
