import os
import random

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from cartlens.llm.bpe import SPLIT, MergeReplay, bpe_decode, bpe_encode, encode_texts, read_ranks
from cartlens.llm.token_files import LONGEST, WordEncoder, canonical_codes, code_lengths, pack, read_tokens, unpack, write_tokens
from cartlens.llm.units import text_units

from . import brute

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def reference():
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})


def test_merge_replay_equals_tiktoken():
    rng = random.Random(5)
    letters = "aaab \n\t'slé\xa0 　 -1½🙂\x1f日"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(2000)]
    texts += ["they'll don't I'M", "<|endoftext|>", "a" * 3001, "the quick brown fox  jumps\r\n\r\n over 123abc"]
    ids, starts = encode_texts(pa.array(texts), MergeReplay(RANKS), regex.compile(SPLIT))
    want = reference().encode_ordinary_batch(texts)
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == want


def test_word_encoder_equals_whole_encodings():
    rng = random.Random(6)
    letters = "aaabT \n\t'slé\xa0\u3000-.,_1½²🙂\x1f日ªʰ\u0301"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(3000)]
    texts += ["they'll don't I'M it.'s a'.s", "<|endoftext|>", "x,y;z 1,2 (a) [b] {c} `d` ~e^", ""]
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    units, order, counts = text_units(pa.array(texts), marks=True)
    ids = encoder.encode(units)
    ends = np.cumsum(counts)
    got = [[i for u in order[end - n : end] for i in ids[u]] for end, n in zip(ends, counts, strict=True)]
    assert got == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_round_trip_of_odd_rows(spark):
    rows = brute.odd_rows()
    docs = spark.createDataFrame(rows, brute.SCHEMA)
    got = bpe_decode(bpe_encode(docs, RANKS), RANKS).collect()
    key = lambda pair: (pair[0] is None, pair[0] or 0, pair[1])
    texts = sorted(((r.doc_id, bytes(r.decoded)) for r in got), key=key)
    assert texts == sorted(((r[0], (r[1] or "").encode()) for r in rows), key=key)
    assert bpe_encode(docs.limit(0), RANKS).collect() == []


def test_code_is_complete_bounded_and_reversible():
    rng = np.random.default_rng(1)
    ids = rng.zipf(1.2, 20_000) % 5000
    for counts in (np.bincount(ids), np.array([2**k for k in range(45)]), np.array([0, 7]), np.array([3, 0, 9])):
        lengths = code_lengths(counts)
        assert lengths.max() <= LONGEST and ((lengths > 0) == (counts > 0)).all()
        assert (counts > 0).sum() < 2 or (2.0 ** -lengths[lengths > 0]).sum() == 1
    lengths = code_lengths(np.bincount(ids))
    codes, table = canonical_codes(lengths)
    for n in (0, 1, 511, 512, 513, 20_000):
        bits, checkpoints = pack(ids[:n], codes, lengths)
        assert (unpack(bits, checkpoints, n, table) == ids[:n]).all()


def test_token_files_hold_all_documents_in_order(spark, tmp_path):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    rows = [r for r in brute.odd_rows() if r[0] is not None] + [(i + 100, t, 0, "", 0) for i, t in brute.copies()]
    write_tokens(spark.createDataFrame(rows, brute.SCHEMA).repartition(5), definition, str(tmp_path / "a"))
    got = sorted(read_tokens(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text, *_) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(want))
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        start += len(want)
    write_tokens(spark.createDataFrame([], brute.SCHEMA), definition, str(tmp_path / "b"))
    assert read_tokens(spark, str(tmp_path / "b")).collect() == []
