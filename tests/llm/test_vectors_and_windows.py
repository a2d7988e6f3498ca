"""Vector codes, hard negatives and planned windows against brute force, on made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellscope.llm import hard_negatives, vector_codes, window_plan
from cellscope.llm.whole_vectors import products
from cellscope.llm.word_bpe import encoder_for

NAN, INF = float("nan"), float("inf")


def vectors(n, dims, seed=4):
    """Clustered vectors with many ties and repeats, then odd ones; labels are null now and then."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, dims))
    rows = [
        (i, np.round(centres[i % 4] + draw.normal(scale=0.4, size=dims), 2).tolist(), None if i % 31 == 0 else i % 5, i, "x")
        for i in range(3, n)
    ]
    odd = [(0, None, 1), (1, [NAN] * dims, 1), (2, [None] + [0.5] * (dims - 1), 2), (n, [INF] * dims, 3),
           (n + 1, [], 1), (n + 2, [1.0] * (dims + 1), 1), (n + 3, rows[5][1], 2), (n + 4, rows[5][1], 3), (None, rows[6][1], 1)]
    return rows + [(*o, 7, None) for o in odd]


SCHEMA = "vec_id long, embedding array<double>, label int, codes int, row string"


def whole(rows, scale=256):
    return {r[0]: np.floor(scale * np.array(r[1])).astype(np.int64) for r in rows}


def test_vector_codes_equal_full_scans(spark):
    rows = vectors(400, 12)
    usable = [r for r in rows if r[1] and len(r[1]) == 12 and None not in r[1] and np.isfinite(r[1]).all()]
    usable.sort(key=lambda r: (r[0] is None, r[0]))
    parts = np.array([np.floor(256 * np.array(r[1])) for r in usable], np.int64).reshape(-1, 4, 3)
    books = parts[:16].transpose(1, 0, 2).copy()
    for turn in range(5):
        far = ((parts.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        for p, e in np.ndindex(4, 16) if turn < 4 else ():
            if (codes[p] == e).any():
                books[p, e] = parts[codes[p] == e, p].sum(axis=0) // (codes[p] == e).sum()
    df = spark.createDataFrame(rows, SCHEMA)
    coded, codebooks = vector_codes.compress(df, keep=("label", "row"), parts=4, entries=16, rounds=4)
    assert (codebooks == books).all()
    got = sorted(((r.vec_id is None, r.vec_id, r.codes, r.error, r.row) for r in coded.collect()), key=lambda r: r[:2])
    want = [(r[0] is None, r[0], codes[:, i].tolist(), far.min(axis=2)[:, i].sum(), r[4]) for i, r in enumerate(usable)]
    assert got == want


def test_vector_codes_of_few_or_no_rows(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], 3), (2, [1.0, 2.5], None)], "vec_id long, embedding array<float>, label int")
    coded, codebooks = vector_codes.compress(few, parts=2)
    assert codebooks.shape == (2, 2, 1)
    assert [(r.vec_id, r.codes, r.error) for r in coded.orderBy("vec_id").collect()] == [(1, [0, 0], 0), (2, [0, 1], 0)]
    none, _ = vector_codes.compress(few.where("vec_id > 5"))
    assert none.count() == 0


@pytest.mark.parametrize("block", [16384, 37])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", 8)
    rows = vectors(300, 6)
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None]
    usable = [r for r in usable if None not in r[1] and np.isfinite(r[1]).all()]
    scaled, want = whole(usable), []
    for a in (r for r in usable if r[0] % 10 == 0):
        scores = {r[0]: int(scaled[r[0]] @ scaled[a[0]]) for r in usable if len(r[1]) == len(a[1])}
        order = sorted((r for r in usable if r[0] in scores and r[0] != a[0]), key=lambda r: (-scores[r[0]], r[0]))
        for p in [r for r in order if r[2] == a[2]][:5]:
            top = scores[p[0]]
            found = [r for r in order if r[2] != a[2] and 80 * top <= 100 * scores[r[0]] <= 100 * top][:5]
            want += [(a[0], p[0], i + 1, r[0], top, scores[r[0]]) for i, r in enumerate(found)]
    df = spark.createDataFrame(rows + rows[:9], SCHEMA)
    got = hard_negatives.mine(df, F.col("vec_id") % 10 == 0).collect()
    assert len(want) > 100
    assert sorted(map(tuple, got)) == sorted(want)


def test_hard_negatives_of_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(df, F.col("vec_id") % 10 == 0).count() == 0


def test_tree_skips_rows_out_of_range():
    """Close anchors need few exact scores beyond the root's."""
    draw = np.random.default_rng(1)
    rows = draw.integers(-200, 200, (500, 8))
    anchors = np.array([[150] * 8]) + draw.integers(0, 3, (20, 8))
    best = lambda a, low, high: np.flatnonzero(high >= np.sort(low)[-5])
    read = 0
    for anchor, at, scores in hard_negatives.scores_along_tree(anchors, rows, best):
        exact = products(rows, anchors[anchor : anchor + 1])[:, 0]
        assert (scores == exact[at]).all() and sorted(scores)[-5:] == sorted(exact)[-5:]
        read += len(at)
    assert read < 500 + 19 * 100


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_bpe_equals_the_library():
    with open(tokenizer_path(), encoding="utf-8") as f:
        vocabulary = f.read()
    plain = Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = True
    draw = random.Random(5)
    near = [chr(c) for c in range(0x180)]
    far = [*near[32:127], *"Σσςİİé日本ＡȺ \x85\x1c😀ƀǅᾈ"]
    texts = ["", "It's 12 <|endoftext|> o'clock'S", "a" * 3000, "́x", "ΑΣ ΑΣ."]
    texts += ["".join(draw.choices(near, k=draw.randint(1, 30))) for _ in range(4000)]
    texts += ["".join(draw.choices(far, k=draw.randint(1, 30))) for _ in range(4000)]
    for text, known in zip(texts, plain.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder_for(vocabulary).encode(text), "<u4").tolist() == known.ids, text


def test_windows_hold_every_piece_once(spark):
    draw = random.Random(2)
    texts = [None, "", "one two three " * 2000] + [" ".join(["word"] * draw.randint(0, 90)) for _ in range(900)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(5, texts[5], 1), (None, "no id", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, nth int").repartition(7)
    pieces = window_plan.pack_fewest(df, tokenizer_path(), window=128).collect()
    plain = Tokenizer.from_file(tokenizer_path())
    want = []
    for i, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, window_plan.END_ID]
        want += [(str(i), n, at, ids[at : at + 128]) for n, at in enumerate(range(0, len(ids), 128))]
    got = [(str(p.doc_id), p.piece, p.start, np.frombuffer(bytes(p.ids), "<u4").tolist()) for p in pieces]
    assert sorted(got) == sorted(want)
    assert all(p.length == len(p.ids) // 4 and p.ids_crc32 == zlib.crc32(bytes(p.ids)) for p in pieces)
    filled = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 128
    assert len(filled) <= -(-sum(p.length for p in pieces) // 128) + 1
    assert window_plan.pack_fewest(df.where("doc_id < 0"), tokenizer_path()).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_is_close_to_the_fewest_windows(seed):
    """No more than 1% above the lower bound given by total length and by pieces over half a window."""
    draw = np.random.default_rng(seed)
    lengths, counts = np.unique(np.clip(draw.lognormal(5 + seed / 3, 1, 20_000), 1, 1024).astype(int), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    plan = window_plan.plan_windows(histogram, 1024)
    held = {}
    for chosen, windows in plan:
        assert sum(n * k for n, k in chosen.items()) <= 1024
        for n, k in chosen.items():
            held[n] = held.get(n, 0) + k * windows
    assert held == histogram
    least = max(-(-int(lengths @ counts) // 1024), int(counts[lengths > 512].sum()))
    assert sum(w for _, w in plan) <= 1.01 * least + 1
